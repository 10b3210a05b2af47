"""Table partitioning schemes. Partitions are the unit of pruning on read and of overwrite on write."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from somnolake.functions.times import utc_date

LOAD_COLUMN = "_load"
MAIN_LOAD = "main"

# Adjacent IDs and timestamps share long prefixes, so these options halve their size compared with Spark's defaults.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the expression that derives its value.

    Without a ``value``, each write specifies its own partition, called a load. With ``gather``, rows are shuffled
    by partition value before writing, so that each task does not write a small file to many partitions.
    """

    column: str
    value: Callable[[], Column] | None = None
    gather: bool = False


BY_LOAD = Partitioning(LOAD_COLUMN)


@dataclass(frozen=True)
class Layout:
    """Partition granularity of a lake. It is fixed at creation; using a different layout later raises an error.

    A period is a ``day``, ``week``, ``month`` or ``year``. Finer partitions make late uploads cheaper to
    merge, but only produce small files at low data volumes.
    """

    session_period: str
    event_period: str
    device_buckets: int
    gather: bool = True

    def by_session_period(self, column: str) -> Partitioning:
        """Return the partitioning for session tables, given a date column or a timestamp column named ``*_utc``."""
        return self._by_period(self.session_period, column)

    def by_event_period(self, column: str) -> Partitioning:
        """Return the partitioning for live event tables, given a date column or a timestamp column named ``*_utc``."""
        return self._by_period(self.event_period, column)

    def by_device(self) -> Partitioning:
        """Return hash partitioning on device ID, for tables in which all of a device's rows are updated together."""
        buckets = self.device_buckets
        return Partitioning(
            f"_bucket_of_{buckets}",
            lambda: F.pmod(F.xxhash64("device_id"), buckets),
            self.gather,
        )

    def _by_period(self, period: str, column: str) -> Partitioning:
        def truncate_to_period() -> Column:
            day = utc_date(column) if column.endswith("_utc") else F.col(column)
            return day if period == "day" else F.trunc(day, period)

        return Partitioning(f"_{period}", truncate_to_period, self.gather)


LAYOUTS = {
    "small": Layout(
        session_period="year", event_period="week", device_buckets=2, gather=False
    ),
    "medium": Layout(session_period="month", event_period="day", device_buckets=16),
    "large": Layout(session_period="day", event_period="day", device_buckets=256),
}
DEFAULT_LAYOUT = "medium"
