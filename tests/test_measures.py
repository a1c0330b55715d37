"""Jobs that stamp a processing time equal their SQL statement in every other column."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tradelake.plans import jobs

SQL_DIR = Path(jobs.__file__).parent / "sql" / "measures"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
STAMPS = ("gold_processed_at", "silver_processed_at", "ingested_at_now")


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql_apart_from_run_time(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    df = df.drop(*[c for c in df.columns if c in STAMPS])
    cols, expected = duckdb_rows(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


def test_trade_tape_equals_a_plain_listing(spark, data_root):
    import json

    import duckdb

    folder = f"{data_root}/sf0.01"
    query = f"SELECT partition, \"offset\", decode(value) FROM '{folder}/trade_messages.parquet'"
    rows = duckdb.sql(query).fetchall()
    expected = []
    for part, off, text in rows:
        try:
            doc = json.loads(text, parse_float=str, parse_int=str, parse_constant=str)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        for i, e in enumerate(doc["data"]):
            if not isinstance(e, dict):
                break
            cells = [e.get(f) for f in ("symbol", "price", "qty")]
            expected.append((part, off, i, *["?" if v is None else v if isinstance(v, str) else json.dumps(v) for v in cells]))
    got = [tuple(r) for r in jobs.trade_tape(spark, folder).collect()]
    assert sorted(got) == sorted(expected)
