"""Column expressions that process a record's ``events`` array without exploding it.

Events outnumber sessions by a factor of twenty or more. Processing them within the row avoids a
shuffle, hash table or sort over all events. Each function sorts an array at most once.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from somnolake.functions.times import parse_timestamp_sql, to_micros, utc_date

_EVENT_TIMESTAMP_SQL = parse_timestamp_sql("e.event_timestamp_utc")
_EVENT_FIELDS = (
    "e.event_id",
    "e.event_type",
    "e.duration_seconds",
    "e.spo2_min_pct",
    _EVENT_TIMESTAMP_SQL,
)


def event_count() -> Column:
    """Return the size of the ``events`` array, or null if the array is null.

    Reading one narrow field lets Parquet prune the others, which make up most of a bronze table's size.
    """
    return F.array_size(F.col("events.spo2_min_pct"))


def deduplicate_events() -> Column:
    """Deduplicate ``events``, ignoring timestamp format differences. Only arrays with duplicate ids are sorted."""
    sorted_sql = f"sort_array(transform(events, e -> struct(struct({', '.join(_EVENT_FIELDS)}) AS fields, e AS event)))"
    deduplicated_sql = _let_sql(
        "sorted",
        sorted_sql,
        "filter(sorted, (e, i) -> i = 0 OR e.fields != sorted[i - 1].fields).event",
    )
    return F.expr(
        f"if(array_size(array_distinct(events.event_id)) < array_size(events), {deduplicated_sql}, events)"
    )


def count_events_by_type(events_col: str, event_types: Sequence[str]) -> Column:
    """Return an array of event counts per lowercased type, followed by the total event count."""
    type_counts_sql = [
        f"array_size(kinds) - array_size(array_remove(kinds, '{event_type}'))"
        for event_type in event_types
    ]
    total_count_sql = f"array_size(filter({events_col}, e -> {' OR '.join(f'{field} IS NOT NULL' for field in _EVENT_FIELDS)}))"
    types_sql = f"transform({events_col}.event_type, kind -> lower(kind))"
    return F.expr(
        _let_sql(
            "kinds",
            types_sql,
            f"array({', '.join(type_counts_sql)}, {total_count_sql})",
        )
    )


def find_event_clusters(
    events_col: str, start_col: str, end_col: str, max_gap: timedelta
) -> Column:
    """Group events between ``start_col`` and ``end_col`` into clusters, splitting at gaps longer than ``max_gap``."""
    spo2_sql = "if(abs(e.spo2_min_pct) < double('infinity'), e.spo2_min_pct, NULL)"
    readings_sql = f"transform({events_col}, e -> struct({_EVENT_TIMESTAMP_SQL} AS at, {spo2_sql} AS spo2))"
    timeline_sql = f"sort_array(filter({readings_sql}, e -> e.at >= {start_col} AND e.at <= {end_col}))"
    gap_sql = "unix_micros(get(timeline, i).at) - unix_micros(get(timeline, i - 1).at)"
    boundaries_sql = f"filter(sequence(0, array_size(timeline)), i -> coalesce({gap_sql} > {to_micros(max_gap)}, true))"
    clusters_sql = """transform(slice(cuts, 2, array_size(cuts)), (stop, k) -> struct(
        timeline[cuts[k]].at AS cluster_start_utc,
        timeline[stop - 1].at AS cluster_end_utc,
        bigint(stop - cuts[k]) AS event_count,
        array_min(slice(timeline, cuts[k] + 1, stop - cuts[k]).spo2) AS lowest_spo2_pct
    ))"""
    return F.expr(
        _let_sql(
            "timeline", timeline_sql, _let_sql("cuts", boundaries_sql, clusters_sql)
        )
    )


def event_ids_on_dates(dates: Collection[date]) -> Column:
    """Return the ``event_id`` and UTC ``event_date`` of events on the given dates, skipping null ids."""
    parsed_events = F.expr(
        f"transform(events, e -> struct(e.event_id, {_EVENT_TIMESTAMP_SQL} AS at))"
    )
    dated_events = F.transform(
        parsed_events,
        lambda e: e.withField("event_date", utc_date(e["at"])).dropFields("at"),
    )
    return F.filter(
        dated_events, lambda e: e["event_id"].isNotNull() & e["event_date"].isin(*dates)
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, so lambdas do not re-evaluate it per element."""
    return f"transform(array({value}), {name} -> {body})[0]"
