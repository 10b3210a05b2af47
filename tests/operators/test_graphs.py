"""Test the iterative graph operators against direct reference solutions."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from somnolake.operators.components import connected_components
from somnolake.operators.effects import compute_adjusted_unit_means
from somnolake.queries.fleet import leak_attribution
from somnolake.queries.sql import build_statement
from tests.builders import make_df, values
from tests.compare import run_sql
from tests.usage import measured


def solve_ridge(pairs: list[tuple[str, str, float]]) -> dict[str, float]:
    """Return each unit's adjusted mean by solving the dense ridge normal equations."""
    unknowns = sorted(
        {("subject", pair[0]) for pair in pairs} | {("unit", pair[1]) for pair in pairs}
    )
    design = np.array(
        [
            [unknown in (("subject", s), ("unit", u)) for unknown in unknowns]
            for s, u, _ in pairs
        ],
        float,
    )
    observed = np.array([value for *_, value in pairs])
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(unknowns)),
        design.T @ (observed - observed.mean()),
    )
    return {
        name: observed.mean() + e
        for (kind, name), e in zip(unknowns, effects, strict=True)
        if kind == "unit"
    }


def test_connected_components_on_long_chain_star_cycle_and_self_loop(spark):
    chain = Random(1).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [
        *pairwise(chain),
        *star,
        *star,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (3000, 3000),
    ]

    members = defaultdict(list)
    for node, component in values(
        connected_components(make_df(spark, "a int, b int", edges)), "node", "component"
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001, 2002],
        [3000],
    ]


def test_connected_components_above_broadcast_threshold(spark):
    edges = [
        *((0, leaf) for leaf in range(1, 1500)),
        *pairwise(range(1499, 1506)),
        (2000, 2001),
    ]
    labels = connected_components(
        make_df(spark, "a int, b int", edges), broadcast_up_to=0
    )
    assert values(labels.groupBy("component").count(), "count") == [2, 1506]


def test_unit_effects_match_ridge_solution_with_hubs_and_chain(spark):
    rng = Random(2)
    edges = {("hub", f"u{n}") for n in range(150)} | {
        (f"s{n}", "hub") for n in range(150)
    }
    edges |= {(f"s{n}", f"u{n + step}") for n in range(100, 200) for step in (0, 1)}
    pairs = [(subject, unit, rng.uniform(2, 40)) for subject, unit in sorted(edges)]

    result = compute_adjusted_unit_means(
        make_df(spark, "subject string, unit string, value double", pairs)
    )
    assert dict(values(result, "unit", "adjusted")) == pytest.approx(
        solve_ridge(pairs), rel=5e-4
    )


def test_constant_values_produce_zero_effects(spark):
    pairs = make_df(
        spark,
        "subject string, unit string, value double",
        [("a", "x", 0.0), ("b", "x", 0.0)],
    )
    assert values(
        compute_adjusted_unit_means(pairs), "unit", "pair_count", "observed", "adjusted"
    ) == [("x", 2, 0.0, 0.0)]


def test_leak_attribution_matches_ridge_solution(spark, snapshot):
    sql = f"""
        SELECT patient_key, device_id, avg(leak_rate_avg_lpm) FROM ({build_statement("silver_sessions")})
        WHERE isfinite(leak_rate_avg_lpm) GROUP BY ALL
    """
    pairs = [tuple(row.values()) for row in run_sql(sql, snapshot).to_pylist()]
    expected = solve_ridge(pairs)

    result = leak_attribution(spark, snapshot).collect()
    assert sorted(row.device_id for row in result) == sorted(expected)
    for row in result:
        leak_rates = [value for _, device, value in pairs if device == row.device_id]
        assert (row.patient_count, row.observed_leak_lpm) == (
            len(leak_rates),
            pytest.approx(np.mean(leak_rates)),
        )
        assert row.adjusted_leak_lpm == pytest.approx(expected[row.device_id], rel=1e-3)


def test_coefficients_are_not_collected_to_driver(spark):
    def measure_result_bytes(row_count: int) -> int:
        key_exprs = "sha2(string(id), 256) AS subject", "sha2(string(-id), 256) AS unit"
        with measured(spark) as usage:
            result = compute_adjusted_unit_means(
                spark.range(row_count).selectExpr(
                    *key_exprs, "double(id % 2 * 6) AS value"
                )
            )
        assert values(
            result.selectExpr("round(adjusted, 6) AS adjusted").distinct(), "adjusted"
        ) == [2.0, 4.0]
        return usage.result_bytes

    assert measure_result_bytes(40_000) - measure_result_bytes(100) < 2_000_000
