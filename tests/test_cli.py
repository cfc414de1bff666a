import pytest

from gustline import cli
from gustline.plans.catalog import PLANS, get_plan_options
from gustline.plans.sql import load_equivalent_sql
from gustline.sources.outputs import read_output
from gustline.sources.tables import publish_table
from tests.support.comparison import assert_matches_sql, assert_rows_equal
from tests.support.tables import T0, epoch_to_datetime


def test_list_describes_every_plan(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(PLANS)


def test_run_writes_output_tables_and_result(spark, messy_dir, tmp_path):
    name = "throttle_delay_alerts"
    out_dir = f"{tmp_path}/out"
    result_dir = f"{tmp_path}/result"
    args = cli.parse_arguments(
        ["run", name, messy_dir, "--out", out_dir, "--result", result_dir]
    )
    args.action(spark, args)
    for path in (result_dir, f"{out_dir}/alerts_to_send"):
        assert_matches_sql(
            read_output(spark, path), load_equivalent_sql()[name], messy_dir
        )


def test_superseded_lists_paths_replaced_by_rerun(spark, tmp_path, capsys):
    for value in (1, 2):
        publish_table(spark.range(value, value + 1), str(tmp_path))
    args = cli.parse_arguments(["superseded", str(tmp_path)])
    args.action(spark, args)
    assert_rows_equal(spark.read.parquet(*capsys.readouterr().out.splitlines()), [(1,)])


def test_describe_shows_options_with_defaults(capsys):
    cli.main(["describe", "throttle_delay_alerts"])
    assert "--set quiet_s=21600" in capsys.readouterr().out


@pytest.mark.parametrize("name", PLANS)
def test_option_defaults_round_trip_through_set_flag(name):
    defaults = get_plan_options(PLANS[name])
    set_flags = [f"--set={option}={value}" for option, value in defaults.items()]
    assert cli.parse_arguments(["run", name, "data", *set_flags]).options == defaults


@pytest.mark.parametrize(
    "command",
    [
        "run no_such_plan data",
        "run region_catalog data --out here",
        "run region_catalog data --set jump=3",
        "run temperature_spikes data --set jump=high",
        "run consume_forecast_and_store data --set per_batch=maybe",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(command):
    with pytest.raises(SystemExit):
        cli.parse_arguments(command.split())


def test_timestamps_without_offset_default_to_utc():
    args = cli.parse_arguments(
        ["backfill", "p.toml", "2024-03-30", "2024-03-30T03:00+02:00"]
    )
    assert (args.start, args.end) == (
        epoch_to_datetime(T0),
        epoch_to_datetime(T0 + 3_600),
    )
