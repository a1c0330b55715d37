"""Small tables for the corpus tests; all texts are made up."""

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, extra=""):
    """A documents table from (doc_id, text) or (doc_id, text, lang) rows."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else None, "made up", None) + (("x",) * bool(extra)) for r in rows]
    return spark.createDataFrame(full, COLUMNS + (f", {extra} string" if extra else ""))


def saved(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
