"""Tests for applying data quality rules to an arbitrary DataFrame."""

import pytest
from pyspark.sql import functions as F

from somnolake.operators.rules import (
    PASSED_COLUMN,
    Rule,
    filter_accepted,
    filter_rejected,
    with_rule_flags,
)
from tests.builders import make_df, values

POSITIVE_RULE = Rule("positive", "n > 0")
EVEN_RULE = Rule("even", "n % 2 = 0", severity="warn")


@pytest.fixture
def numbers(spark):
    return make_df(spark, "n int", [(None,), (-2,), (1,), (2,)])


def test_null_rule_result_fails_so_every_row_is_accepted_or_rejected(numbers):
    assert values(filter_accepted(numbers, [POSITIVE_RULE, EVEN_RULE]), "n") == [1, 2]
    assert values(
        filter_rejected(numbers, [POSITIVE_RULE, EVEN_RULE]),
        "n",
        "_dq_positive",
        "_dq_even",
    ) == [
        (None, False, False),
        (-2, False, True),
    ]


def test_accepted_rows_keep_flags_only_when_requested(numbers):
    assert filter_accepted(numbers, [POSITIVE_RULE, EVEN_RULE]).columns == ["n"]
    assert values(
        filter_accepted(numbers, [POSITIVE_RULE, EVEN_RULE], keep_flags=True),
        "n",
        "_dq_even",
    ) == [(1, False), (2, True)]


@pytest.mark.parametrize(
    "rules", [[], [EVEN_RULE], [Rule("never", "false", severity="info")]]
)
def test_all_rows_pass_without_error_severity_rules(numbers, rules):
    assert values(with_rule_flags(numbers, rules), PASSED_COLUMN) == [True] * 4


def test_rule_accepts_column_expression_referencing_earlier_flag(numbers):
    combined_rule = Rule("even_and_positive", F.col("_dq_even") & (F.col("n") > 0))
    assert values(filter_accepted(numbers, [EVEN_RULE, combined_rule]), "n") == [2]


def test_rule_accepts_callable_condition(numbers):
    assert values(
        filter_accepted(numbers, [Rule("filled", lambda df: df[0].isNotNull())]), "n"
    ) == [-2, 1, 2]


def test_rejects_duplicate_rule_names(numbers):
    with pytest.raises(ValueError, match="_dq_even"):
        with_rule_flags(numbers, [EVEN_RULE, EVEN_RULE])
