"""SQL over the ingested tables and over the undecoded log."""

from __future__ import annotations

import pytest

from compare import assert_same, duck, spark_rows
from conftest import data_dir
from tributary.plans import messages, streams, tables

PROGRESS_SQL = """
SELECT day, sum(messages), sum(typed_events), sum(text_events) FROM (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS date) AS day, 1 AS messages, 0 AS typed_events, 0 AS text_events FROM click_log
  UNION ALL SELECT CAST(event_time AT TIME ZONE 'UTC' AS date), 0, 1, 0 FROM click_history
  UNION ALL SELECT CAST(make_timestamp(1000 * TRY_CAST("timestamp" AS bigint)) AS date), 0, 0, 1
            FROM click_events_text WHERE event_id IS NOT NULL)
GROUP BY day
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingestion_progress(spark, folder):
    assert_same(tables.adhoc_sql(spark, data_dir(folder)), duck(data_dir(folder)), PROGRESS_SQL)


def test_adhoc_sql_takes_any_statement(spark, sf001):
    got = tables.adhoc_sql(spark, sf001, "SELECT count(*) FROM click_history WHERE action = :action", {"action": "click"})
    want = duck(sf001).execute("SELECT count(*) FROM click_history WHERE action = 'click'").fetchone()
    assert tuple(got.first()) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_decodes_the_raw_log(spark, folder):
    root = data_dir(folder)
    views = tables.sql_on_raw_log(spark, root)
    assert views._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    found = {r.page: r.views for r in views.collect()}
    assert len(found) == views.count()
    clicks = streams.ingest_clicks(spark, root)
    assert sum(found.values()) == clicks.count()
    fields = "e.event_id, e.user, e.action, e.timestamp, e.company, e.page"
    typed = tables.sql_on_raw_log(spark, root, f"""
        SELECT topic, partition, offset, {fields} FROM (SELECT *, decode_event(value) AS e FROM click_log)
        WHERE hex(substring(value, 1, 5)) = '0000000003' AND e IS NOT NULL""")
    assert spark_rows(typed) == spark_rows(messages.decode_typed(spark, root))
    direct = tables.sql_on_raw_log(spark, root, """
        SELECT decode_event(value).page, count(*) AS views FROM click_log
        WHERE decode_event(value).action = 'click' GROUP BY decode_event(value).page""")
    assert {tuple(r) for r in direct.collect()} == set(found.items())
