"""Every report that has a DuckDB cross-check query returns the same rows over the same tables."""

from pathlib import Path

import pytest

from kbspark import reports
from kbspark.compare import diff
from tests.conftest import duck_views

SQL_DIR = Path(reports.__file__).parent / "sql"
SQL_FILES = sorted(p for p in SQL_DIR.glob("*.sql") if p.stem != "accepted_ticket_passages")
REPORT_NAMES = {"text_prefix": "text_prefix_report"}


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_report_matches_duckdb_sql(spark, data_root, scale, sql_file):
    root = data_root / scale
    report = getattr(reports, REPORT_NAMES.get(sql_file.stem, sql_file.stem))
    df = report(spark, str(root))
    got = [r.asDict() for r in df.collect()]
    res = duck_views(root).execute(sql_file.read_text(encoding="utf-8"))
    cols = [d[0] for d in res.description]
    want = [dict(zip(cols, r)) for r in res.fetchall()]
    assert sorted(df.columns) == sorted(cols)
    assert diff(got, want, df.columns) is None


def test_gold_run_passages_match_sql(spark, data_root):
    root = data_root / "sf0.01"
    df = reports.tickets_to_gold(spark, str(root)).select("source_file", "custom_id", "canal", "texto")
    got = [r.asDict() for r in df.collect()]
    res = duck_views(root).execute((SQL_DIR / "accepted_ticket_passages.sql").read_text(encoding="utf-8"))
    cols = [d[0] for d in res.description]
    want = [dict(zip(cols, r)) for r in res.fetchall()]
    assert diff(got, want, df.columns) is None
