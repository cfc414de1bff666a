"""Test the completeness of side tables, which plans write in addition to their returned results."""

import pytest

from gustline.plans.catalog import PLANS
from gustline.plans.sql import load_equivalent_sql, prepend_shared_ctes
from gustline.sources.outputs import read_output
from tests.support.comparison import assert_matches_sql, run_sql
from tests.support.parallel import run_selected

SQL = load_equivalent_sql()
FAILED_REPLIES_SQL = """
    SELECT DISTINCT reply_id, status, body FROM forecast_replies
    WHERE (status = 200 AND json_type(try_cast(body AS JSON), '$.predictions') = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(try_cast(body AS JSON), '$.predictions[*]'))
    ) IS NOT TRUE"""

SIDE_TABLES = {
    "poll_and_publish": (
        "dropped_cycles",
        f"SELECT * FROM ({SQL['cycle_gate_report']}) WHERE verdict <> 'published'",
    ),
    "validate_messages": (
        "message_quarantine",
        f"""SELECT feed_id, msg_offset, msg_value, verdict
            FROM topic_messages JOIN ({SQL["validate_messages"]}) USING (feed_id, msg_offset)
            WHERE verdict <> 'ok'""",
    ),
    "compact_weather_store": (
        "weather_quarantine",
        prepend_shared_ctes("""-- uses: timed_history
            SELECT doc_id, if(region IS NULL, 'no_region', 'bad_timestamp') AS reason
            FROM timed_history WHERE region IS NULL OR dt IS NULL"""),
    ),
    "stream_distinct_observations": (
        "late_readings",
        prepend_shared_ctes("""-- uses: readings
            SELECT feed_id, msg_offset, pos FROM readings
            WHERE region IS NOT NULL AND floor(epoch(sent_at)) - dt > 3600"""),
    ),
    "consume_forecast_and_store": ("weather", SQL["consume_and_append_weather"]),
    "unpack_forecast_replies": ("unusable_replies", FAILED_REPLIES_SQL),
    "upsert_forecast_replies": ("failed_replies", FAILED_REPLIES_SQL),
}


@pytest.fixture(scope="module")
def side_tables(request, spark, messy_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("side_tables")

    def run(name):
        PLANS[name](spark, messy_dir, f"{root}/{name}")
        return read_output(spark, f"{root}/{name}/{SIDE_TABLES[name][0]}")

    return run_selected(request, run)


@pytest.mark.parametrize("name", SIDE_TABLES)
def test_side_table_matches_sql(name, side_tables, messy_dir):
    statement = SIDE_TABLES[name][1]
    expected = run_sql(statement, messy_dir)
    assert expected.num_rows > 0
    actual_df = side_tables[name].result().select(*expected.column_names)
    assert_matches_sql(actual_df, statement, messy_dir)
