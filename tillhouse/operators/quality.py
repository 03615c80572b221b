"""Row-level data quality checks that flag rows, count violations or raise, each in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, when

from tillhouse.functions.comparison import any_of

Checks = Mapping[str, Column]
"""Maps each rule name to a non-nullable condition that is true when a row violates the rule."""


class QualityError(ValueError):
    """Raised when required quality checks fail. `violations` holds the row count per failed rule."""

    def __init__(self, dataset_name: str, violations: Mapping[str, int]) -> None:
        self.violations = {rule: count for rule, count in violations.items() if count}
        summary = ", ".join(
            f"{rule} ({count} rows)" for rule, count in self.violations.items()
        )
        super().__init__(f"{dataset_name} failed its quality checks: {summary}")


@dataclass(frozen=True)
class Rule:
    """A not-null, minimum or maximum constraint on a column. Nulls pass min and max rules."""

    kind: Literal["null", "min", "max"]
    column: str
    bound: float | None = None

    def __post_init__(self) -> None:
        if self.kind not in ("null", "min", "max"):
            raise ValueError(f"Unknown kind of rule for {self.column}: {self.kind!r}")

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}"

    def broken_by(self, value: Column) -> Column:
        """Return a non-nullable condition that is true where `value` violates the rule."""
        if self.kind == "null":
            return value.isNull()
        out_of_range = value < self.bound if self.kind == "min" else value > self.bound
        return value.isNotNull() & out_of_range


def build_rules(
    null_checks: Sequence[str] = (),
    range_checks: Mapping[str, Mapping[str, float]] | None = None,
) -> tuple[Rule, ...]:
    """Build rules from one `[quality.*]` config section, with null checks first."""
    rules = [Rule("null", column) for column in null_checks]
    for column, bounds in (range_checks or {}).items():
        rules += [Rule(kind, column, bound) for kind, bound in bounds.items()]
    return tuple(rules)


def build_checks(
    rules: Sequence[Rule], typed_exprs: Mapping[str, Column] | None = None
) -> Checks:
    """Bind rules to columns. `typed_exprs` supplies parsed values to check instead of raw columns."""
    typed_exprs = typed_exprs or {}
    return {
        rule.name: rule.broken_by(typed_exprs.get(rule.column, col(rule.column)))
        for rule in rules
    }


def accepted(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows that pass all checks."""
    return df.filter(~any_of(checks.values()))


def get_rejected_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows that fail any check, with comma-separated rule names in `failed_rules`."""
    failed_rules = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in checks.items())
    )
    return df.filter(any_of(checks.values())).withColumn("failed_rules", failed_rules)


def violation_counts(checks: Checks) -> list[Column]:
    """Return one aggregate per rule that counts its violations, aliased to the rule name."""
    return [count_if(is_violated).alias(name) for name, is_violated in checks.items()]


def build_quality_report(df: DataFrame, checks: Checks) -> DataFrame:
    """Return one row per rule with `rule_name`, `violations`, `rows_checked` and `passed`."""
    return (
        df.agg(F.count("*").alias("rows_checked"), *violation_counts(checks))
        .unpivot("rows_checked", list(checks), "rule_name", "violations")
        .select("rule_name", "violations", "rows_checked")
        .withColumn("passed", col("violations") == 0)
    )


def enforce_checks(df: DataFrame, checks: Checks, dataset_name: str) -> None:
    """Raise `QualityError` if any row fails a check."""
    counts = df.agg(*violation_counts(checks)).first().asDict() if checks else {}
    if any(counts.values()):
        raise QualityError(dataset_name, counts)
