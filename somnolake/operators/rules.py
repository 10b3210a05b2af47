"""Named data quality rules for batch and streaming DataFrames."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
PASSED_COLUMN = "_dq_passed"


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition that valid rows satisfy: a SQL expression, a Column, or a function from DataFrame to Column.

    Only rules of severity ``error`` reject a row; any other severity just flags it. A condition may refer
    to the flags of earlier rules.
    """

    name: str
    condition: str | Column | Callable[[DataFrame], Column]
    severity: str = ERROR

    @property
    def flag(self) -> str:
        """The name of the column that holds this rule's result."""
        return f"_dq_{self.name}"

    def holds(self, df: DataFrame) -> Column:
        """Return whether each row passes. Null counts as a failure, so every row is either accepted or rejected."""
        if isinstance(self.condition, str):
            return F.expr(f"coalesce({self.condition}, false)")
        condition = (
            self.condition if isinstance(self.condition, Column) else self.condition(df)
        )
        return F.coalesce(condition, F.lit(False))


def with_rule_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one flag column per rule, plus ``_dq_passed``, which is true when no error rule fails."""
    flag_cols = [*(rule.flag for rule in rules), PASSED_COLUMN]
    conflicts = sorted(
        {name for name in flag_cols if flag_cols.count(name) > 1 or name in df.columns}
    )
    if conflicts:
        raise ValueError(
            f"flag columns must be new and distinct: {', '.join(conflicts)}"
        )
    passed_sql = (
        " AND ".join(f"`{rule.flag}`" for rule in rules if rule.severity == ERROR)
        or "true"
    )
    return df.select(
        "*", *(rule.holds(df).alias(rule.flag) for rule in rules)
    ).withColumn(PASSED_COLUMN, F.expr(passed_sql))


def filter_accepted(
    df: DataFrame, rules: Sequence[Rule], keep_flags: bool = False
) -> DataFrame:
    """Return the rows that pass every error rule. Set ``keep_flags`` to inspect their warnings."""
    accepted_df = with_rule_flags(df, rules).filter(PASSED_COLUMN)
    return (
        accepted_df
        if keep_flags
        else accepted_df.drop(PASSED_COLUMN, *(rule.flag for rule in rules))
    )


def filter_rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any error rule, with flag columns showing which rules failed."""
    return with_rule_flags(df, rules).filter(~F.col(PASSED_COLUMN))
