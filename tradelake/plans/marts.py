"""Mart refresh: staging views, the two reporting marts, then the data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import marts, quality
from tradelake.operators.repairs import quarantine_reasons, standard_spelling
from tradelake.plans.gold import build_gold
from tradelake.sources.tables import materialize, overwrite_table, record_commit

REPORT_SCHEMA = "table_name string, column_name string, rule string, failures bigint, passed boolean"


class DataTestFailure(RuntimeError):
    """Raised when a data test fails and the caller asked for failures to stop the run."""


def staging_views(spark: SparkSession, silver: DataFrame, revenue: DataFrame, metrics: DataFrame) -> dict[str, DataFrame]:
    """Publish the three staging models as temporary views and return them by name."""
    views = {
        "stg_trades": marts.stg_trades(silver),
        "stg_revenue_per_minute": marts.stg_revenue_per_minute(revenue),
        "stg_symbol_metrics": marts.stg_symbol_metrics(metrics),
    }
    return {name: materialize(df, name, "view") for name, df in views.items()}


def mart_frames(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The two marts as lazy DataFrames over the staging models."""
    span = marts.revenue_span(stg["stg_revenue_per_minute"])
    return {
        "symbol_summary": marts.symbol_summary(stg["stg_symbol_metrics"], span),
        "hourly_volume": marts.hourly_volume(stg["stg_revenue_per_minute"]),
    }


def refresh_marts(
    silver: DataFrame,
    revenue: DataFrame,
    metrics: DataFrame,
    base: str,
    history: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Rebuild views and marts, store the marts under ``base``, run the ten data tests.

    Marts are replaced before the tests run, so failing tests leave the new
    marts in place. An empty ``symbol_summary`` always fails the run; other
    failed rules raise only when ``raise_on_failure`` is set. Returns the test
    report, one row per rule.
    """
    spark = silver.sparkSession
    stg = staging_views(spark, silver, revenue, metrics)
    stored = {}
    for name, df in mart_frames(stg).items():
        stored[name] = materialize(df, name, "table", path=f"{base}/{name}")
        if history:
            record_commit(spark, history, f"mart_{name}", "CREATE OR REPLACE TABLE AS SELECT", {"mode": "Overwrite"})
    report = quality.quality_report({**stg, **stored}).collect()
    failed = [r for r in report if not r.passed]
    if any(r.rule == "min_rows" for r in failed):
        raise DataTestFailure("symbol_summary is empty after the refresh")
    if raise_on_failure and failed:
        names = ", ".join(f"{r.rule}({r.table_name}.{r.column_name})" for r in failed)
        raise DataTestFailure(f"data tests failed: {names}")
    return spark.createDataFrame(report, REPORT_SCHEMA)


def mart_row_count_check(summary: DataFrame, raise_on_empty: bool = False) -> DataFrame:
    """One row: the mart's ``row_count`` and ``passed`` when it has at least one row."""
    out = summary.agg(F.count(F.lit(1)).alias("row_count")).withColumn("passed", F.col("row_count") >= 1)
    if raise_on_empty and not out.first().passed:
        raise DataTestFailure("symbol_summary is empty")
    return out


def build_from_accepted(silver: DataFrame, base: str) -> DataFrame:
    """Set trades aside that would fail the data tests, and build aggregates and marts from the rest.

    Under ``base``, ``quarantine`` gets the trades set aside, as received, with
    their ``reasons``; ``accepted`` the others in standard spelling; ``gold`` and
    ``marts`` what is built from those, and ``quality_report`` the data tests'
    results. Returns ``trade_id, symbol, side, reasons`` of every trade.
    """
    spark = silver.sparkSession
    spelled = standard_spelling(silver.withColumn("_received", F.struct("symbol", "side"))).withColumn("reasons", quarantine_reasons())
    aside = spelled.where(F.size("reasons") > 0).withColumns({"symbol": F.col("_received.symbol"), "side": F.col("_received.side")})
    overwrite_table(aside.select(*silver.columns, "reasons"), f"{base}/quarantine")
    overwrite_table(spelled.where(F.size("reasons") == 0).select(*silver.columns), f"{base}/accepted")
    accepted = spark.read.schema(silver.schema).parquet(f"{base}/accepted")
    history = f"{base}/_commits"
    if not build_gold(accepted, f"{base}/gold", history=history).isEmpty():
        revenue, metrics = (spark.read.parquet(f"{base}/gold/{name}") for name in ("revenue_per_minute", "symbol_metrics"))
        overwrite_table(refresh_marts(accepted, revenue, metrics, f"{base}/marts", history=history), f"{base}/quality_report")
    return spelled.select("trade_id", "symbol", "side", "reasons")
