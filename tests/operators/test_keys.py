"""Tests for filtering rows by a key table of any size."""

import pytest

from somnolake.operators.keys import filter_by_keys, possibly_matching, surely_unmatched
from tests.compare import assert_same_rows


@pytest.mark.parametrize("broadcast_limit", [200, 1_000])
def test_prefilter_splits_rows_with_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "somnolake.operators.keys.MAX_BROADCAST_HASHES", broadcast_limit
    )
    df = spark.range(10_000).selectExpr(
        "id", "nullif(id div 2, 0) AS number", "if(id < 100, null, 'a') AS name"
    )
    keys = df.filter("id % 50 < 2").drop("id")
    candidates, unmatched = (
        filter_fn(df, keys, keys.count(), bloom=True)
        for filter_fn in (possibly_matching, surely_unmatched)
    )
    assert_same_rows(candidates.union(unmatched), df)
    assert filter_by_keys(unmatched, keys).isEmpty()
    assert 400 <= candidates.count() < 500
