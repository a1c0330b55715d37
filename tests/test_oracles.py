"""Each job equals its SQL statement of the result, run by DuckDB over the same tables."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tradelake.plans import jobs

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
ORDERED = {"latest_trades", "latest_minutes", "top_trades_report", "trades_per_symbol", "hourly_volume_report"}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
