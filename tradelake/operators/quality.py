"""Data tests on staging views and marts.

Column tests return their violations, so an empty result passes; the report
turns every rule into one row with a failure count.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.schemas import ACCEPTED_SIDES, ACCEPTED_SYMBOLS

log = logging.getLogger(__name__)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their ``occurrences``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row: ``null_rows``, the number of rows where the column is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_rows"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with their row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def check_min_rows(df: DataFrame, n: int = 1) -> DataFrame:
    """One row: ``row_count`` (counted up to ``n`` only) and ``passed`` when there are at least ``n``."""
    counted = df.limit(n).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.withColumn("passed", F.col("row_count") >= n)


def skip_if_empty(df: DataFrame, job: str) -> bool:
    """True when ``df`` has no rows, so that ``job`` should write nothing; reads at most one row."""
    empty = df.isEmpty()
    if empty:
        log.info("%s: no input rows, nothing written", job)
    return empty


# The project's data tests: (table, column, rule, accepted values).
RULES = (
    ("stg_trades", "trade_id", "unique", None),
    ("stg_symbol_metrics", "symbol", "unique", None),
    ("symbol_summary", "symbol", "unique", None),
    ("stg_trades", "trade_id", "not_null", None),
    ("stg_trades", "symbol", "not_null", None),
    ("stg_symbol_metrics", "symbol", "not_null", None),
    ("symbol_summary", "symbol", "not_null", None),
    ("stg_trades", "symbol", "accepted_values", ACCEPTED_SYMBOLS),
    ("stg_trades", "side", "accepted_values", ACCEPTED_SIDES),
    ("symbol_summary", "*", "min_rows", None),
)


def unique_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of the unique-key rules as ``table_name, column_name, value, occurrences``."""
    parts = [
        check_unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"), "occurrences",
        )
        for t, c, rule, _ in RULES
        if rule == "unique"
    ]
    return _union(parts)


def not_null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per not-null rule: ``table_name, column_name, null_rows, passed``."""
    parts = [
        check_not_null(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "null_rows",
            (F.col("null_rows") == 0).alias("passed"),
        )
        for t, c, rule, _ in RULES
        if rule == "not_null"
    ]
    return _union(parts)


def accepted_value_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the accepted lists as ``column_name, value, rows``; each table is counted once for all its rules."""
    by_table: dict[str, dict] = {}
    for t, c, rule, values in RULES:
        if rule == "accepted_values":
            by_table.setdefault(t, {})[c] = values
    parts = []
    for t, accepted in by_table.items():
        counts = tables[t].groupBy(*accepted).agg(F.count(F.lit(1)).alias("_rows"))
        found = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.when(~F.col(c).isin(*values), F.col(c)).cast("string").alias("value"), "_rows")
            for c, values in accepted.items()
        ]))
        parts.append(counts.select(found).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.sum("_rows").alias("rows")))
    return _union(parts)


def _table_failures(df: DataFrame, table: str, rules) -> DataFrame:
    """Failure counts of all rules on one table: one aggregation, plus a group-by per unique rule.

    Rows are first counted per combination of the few values that accepted-value
    columns have; the other counts follow from that small result.
    """
    combined = df.groupBy(*[c for c, rule, _ in rules if rule == "accepted_values"]).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c, rule, _ in rules if rule == "not_null"],
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    single = []
    for column, rule, values in rules:
        if rule == "not_null":
            single.append((column, rule, total(f"_null_{column}")))
        elif rule == "accepted_values":
            c = F.col(column)
            single.append((column, rule, F.count_distinct(F.when(~c.isin(*values), c))))
        elif rule == "min_rows":
            single.append((column, rule, F.when(total("_rows") == 0, 1).otherwise(0)))
        elif rule != "unique":
            raise ValueError(f"unknown rule {rule}")
    parts = []
    if single:
        counts = combined.agg(*[expr.cast("bigint").alias(f"_{i}") for i, (_, _, expr) in enumerate(single)])
        stacked = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"_{i}").alias("failures"))
            for i, (c, r, _) in enumerate(single)
        ]))
        parts.append(counts.select(stacked))
    for column, rule, _ in rules:
        if rule == "unique":
            repeated = check_unique(df, column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
            parts.append(repeated.select(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), "failures"))
    return _union(parts).select(F.lit(table).alias("table_name"), "column_name", "rule", "failures")


def quality_report(tables: dict[str, DataFrame], rules=RULES) -> DataFrame:
    """One row per rule: ``table_name, column_name, rule, failures, passed``.

    Rules on the same table share one aggregation pass; each uniqueness rule
    adds the group-by on its column that it cannot do without.
    """
    by_table: dict[str, list] = {}
    for t, c, rule, values in rules:
        by_table.setdefault(t, []).append((c, rule, values))
    parts = [_table_failures(tables[t], t, table_rules) for t, table_rules in by_table.items()]
    return _union(parts).withColumn("passed", F.col("failures") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
