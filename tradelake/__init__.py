"""Trade analytics on Spark.

A library of DataFrame operators and Spark jobs for a market-trade feed:
socket frames and broker messages are parsed into a raw (bronze) table,
cleaned and upserted into one row per trade (silver), aggregated into
per-minute and per-symbol tables (gold), and published as reporting marts
with data-quality checks. Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so the same code serves batch
backfills and Structured Streaming micro-batches.
"""

__all__ = ["schemas"]
