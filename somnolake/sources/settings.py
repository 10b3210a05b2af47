"""Temporary Spark session configuration, for settings that have no reader or writer option."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_LOCK = Lock()
_ref_counts = Counter()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless the application has already set it.

    Job steps run concurrently in one session, so the setting is reference-counted and unset when the last one exits.
    """
    key = (spark._jsparkSession, name)
    with _LOCK:
        is_managed = key in _ref_counts or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _ref_counts[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _LOCK:
                _ref_counts[key] -= 1
                if not _ref_counts[key]:
                    del _ref_counts[key]
                    spark.conf.unset(name)
