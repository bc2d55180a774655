"""Declarative data-quality checks.

Each check returns its failing rows (or failure counts) as a DataFrame and passes when there
are none. ``run_checks`` evaluates a list of rules into one report, with one aggregate pass per
table for the row-level rules, and ``enforce`` fails a run on an error-level failure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, failures) for every column: NULL count, in one pass over ``df``."""
    cols = list(cols) if cols is not None else df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, failures)")


def check_unique(df: DataFrame, col: str, within: Sequence[str] = ()) -> DataFrame:
    """Non-NULL values of ``col`` that occur on more than one row (with equal ``within`` columns),
    with their count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(*within, col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_accepted_range(df: DataFrame, col: str, lo: float | None, hi: float | None) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside the inclusive bounds."""
    return df.where(_outside(Rule("", col, "accepted_range", lo=lo, hi=hi)))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row with ``field`` equal to it."""
    keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(
        keys, child[col] == keys["__parent_key"], "left_anti"
    )


@dataclass(frozen=True)
class Rule:
    """One declared check on one model column.

    kind: 'not_null', 'unique', 'accepted_values', 'accepted_range' or 'relationships'.
    severity: 'error' fails the run, 'warning' is only reported.
    within: columns that a unique value may differ in and occur again.
    """

    model: str
    column: str
    kind: str
    severity: str = "error"
    values: tuple[str, ...] = ()
    lo: float | None = None
    hi: float | None = None
    parent: str | None = None
    parent_field: str | None = None
    within: tuple[str, ...] = ()


REPORT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("column_name", StringType()),
        StructField("rule", StringType()),
        StructField("severity", StringType()),
        StructField("failures", LongType()),
    ]
)


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` over ``tables`` into (model, column_name, rule, severity, failures, status).

    ``failures`` counts failing rows, and for unique and accepted_values distinct failing values.
    ``status`` is 'pass' without failures, else 'fail'. NULL fails only not_null. The not_null and
    accepted_range rules of a model share one aggregate pass, its accepted_values rules another one;
    the rest are grouped queries. All parts are unioned lazily; nothing is collected.
    """
    parts: list[DataFrame] = []

    def report(model: str, counts: DataFrame, done: Sequence[Rule]) -> None:
        """Add the report rows of ``done``, whose failures are the columns r0, r1, ... of one row."""
        entries = ", ".join(f"'{r.column}', '{r.kind}', '{r.severity}', r{i}" for i, r in enumerate(done))
        parts.append(counts.selectExpr(f"stack({len(done)}, {entries}) as (column_name, rule, severity, failures)")
                     .select(F.lit(model).alias("model"), "column_name", "rule", "severity", F.col("failures").cast("long")))

    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        by_model.setdefault(r.model, []).append(r)
    for model, model_rules in by_model.items():
        df = tables[model]
        by_row = [r for r in model_rules if r.kind in ("not_null", "accepted_range")]
        if by_row:
            failing = [F.col(r.column).isNull() if r.kind == "not_null" else _outside(r) for r in by_row]
            report(model, df.agg(*[F.count_if(bad).alias(f"r{i}") for i, bad in enumerate(failing)]), by_row)
        by_value = [r for r in model_rules if r.kind == "accepted_values"]
        if by_value:
            bad = [F.when(~F.col(r.column).isin(list(r.values)), F.struct(F.lit(i).alias("rule"), F.col(r.column).cast("string").alias("value")))
                   for i, r in enumerate(by_value)]
            found = df.select(F.explode(F.array_compact(F.array(*bad))).alias("bad")).select("bad.*").distinct()
            report(model, found.agg(*[F.count_if(F.col("rule") == i).alias(f"r{i}") for i in range(len(by_value))]), by_value)
        for r in model_rules:
            if r.kind == "unique":
                bad = check_unique(df, r.column, r.within)
            elif r.kind == "relationships":
                bad = check_relationships(df, r.column, tables[r.parent], r.parent_field or r.column)
            else:
                continue
            report(model, bad.agg(F.count(F.lit(1)).alias("r0")), [r])
    found = union_all(parts) if parts else spark.createDataFrame([], REPORT_SCHEMA)
    return found.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def _outside(rule: Rule) -> Column:
    """Whether the rule's column lies outside its bounds."""
    c, bad = F.col(rule.column), F.lit(False)
    if rule.lo is not None:
        bad = bad | (c < rule.lo)
    if rule.hi is not None:
        bad = bad | (c > rule.hi)
    return c.isNotNull() & bad


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames of one column layout as a balanced tree.

    A chain of n unions re-analyses the growing plan n times; pairing halves keeps the
    analysis work near n log n. The optimizer flattens the tree into one Union either way.
    """
    level = list(parts)
    while len(level) > 1:
        paired = [level[i].union(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]


class QualityCheckError(RuntimeError):
    """Raised when an error-level rule has failures."""


def enforce(report_rows: Sequence) -> None:
    """Raise on any error-level failure in collected report rows (a report is one row per rule)."""
    failed = [r for r in report_rows if r["failures"] and r["severity"] == "error"]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']}:{r['rule']}={r['failures']}" for r in failed)
        raise QualityCheckError(f"{len(failed)} error-level checks failed: {names}")
