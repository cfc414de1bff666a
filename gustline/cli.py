"""Command-line interface to list, describe and run plans, or run the live pipeline."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from gustline.deployment import DeploymentConfig
from gustline.maintenance.snapshot import write_snapshot
from gustline.plans.catalog import PLANS, get_plan_options, writes_tables
from gustline.session import build_session
from gustline.sources.tables import VersionedTable


def main(argv: Sequence[str] | None = None) -> None:
    arguments = parse_arguments(argv)
    if arguments.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:32}{plan.__doc__.splitlines()[0]}")
    elif arguments.command == "describe":
        plan = PLANS[arguments.plan]
        defaults = (
            f"  --set {name}={value}" for name, value in get_plan_options(plan).items()
        )
        print(inspect.getdoc(plan), "", *defaults, sep="\n")
    else:
        with build_session(arguments.master, dict(arguments.conf)) as spark:
            arguments.action(spark, arguments)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the arguments, so that invalid input fails before Spark starts."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "run":
        try:
            arguments.options = _parse_plan_options(arguments)
        except ValueError as error:
            parser.error(str(error))
    return arguments


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    session_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    deployment_parser = argparse.ArgumentParser(
        add_help=False, parents=[session_parser]
    )
    deployment_parser.add_argument(
        "config", help="TOML file that describes the pipeline"
    )
    plan_parser = argparse.ArgumentParser(add_help=False)
    plan_parser.add_argument("plan", choices=PLANS, metavar="PLAN")

    parser = argparse.ArgumentParser(prog="gustline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show the plans and what they do")
    commands.add_parser(
        "describe", parents=[plan_parser], help="explain a plan and show its options"
    )

    run = commands.add_parser(
        "run", parents=[plan_parser, session_parser], help="run a plan over tables"
    )
    run.add_argument("data_dir", help="folder with the input tables")
    run.add_argument(
        "--set", help="an option of the plan; `describe` lists them", **key_value_kwargs
    )
    run.add_argument(
        "--out", help="folder for the plan's tables; name it again to resume"
    )
    run.add_argument(
        "--result", help="new folder for the result; without one, show a preview"
    )
    run.add_argument(
        "--format", default="parquet", help="the result's format, such as json or csv"
    )
    run.set_defaults(action=_run_plan)

    stream = commands.add_parser(
        "stream", parents=[deployment_parser], help="run the live pipeline"
    )
    stream.set_defaults(action=_run_streaming)

    backfill = commands.add_parser(
        "backfill", parents=[deployment_parser], help="poll a past period"
    )
    backfill.add_argument(
        "start", type=_parse_timestamp, help="ISO time, UTC unless it says otherwise"
    )
    backfill.add_argument("end", type=_parse_timestamp, help="ISO time, excluded")
    backfill.add_argument(
        "--consume",
        action="store_true",
        help="also fill the stores, if `stream` is not running",
    )
    backfill.set_defaults(action=_run_backfill)

    snapshot = commands.add_parser(
        "snapshot",
        parents=[deployment_parser],
        help="write the pipeline's stores as tables for `run`",
    )
    snapshot.add_argument("data_dir", help="new folder for the tables")
    snapshot.set_defaults(action=_run_snapshot)

    superseded = commands.add_parser(
        "superseded",
        parents=[session_parser],
        help="list the folders that a table no longer uses",
    )
    superseded.add_argument("table", help="folder of a table whose rows change")
    superseded.set_defaults(action=_list_superseded_folders)
    return parser


def _parse_plan_options(arguments: argparse.Namespace) -> dict[str, object]:
    """Return the plan's keyword arguments, each converted to the type of its default."""
    plan, options = PLANS[arguments.plan], {}
    defaults = get_plan_options(plan)
    for name, raw_value in arguments.set:
        if name not in defaults:
            raise ValueError(f"{arguments.plan} has no option {name}")
        convert = (
            _parse_bool if isinstance(defaults[name], bool) else type(defaults[name])
        )
        options[name] = convert(raw_value)
    if arguments.out:
        if not writes_tables(plan):
            raise ValueError(
                f"{arguments.plan} keeps no tables; use --result to save its result"
            )
        options["out_dir"] = arguments.out
    return options


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = PLANS[arguments.plan](spark, arguments.data_dir, **arguments.options)
    if arguments.result:
        result.write.save(arguments.result, arguments.format, header=True)
    else:
        result.show()


def _run_streaming(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run until a streaming query fails and raise its error so a supervisor can restart the job."""
    DeploymentConfig.from_file(arguments.config).start(spark)
    spark.streams.awaitAnyTermination()


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    deployment = DeploymentConfig.from_file(arguments.config)
    pipeline = deployment.pipeline(spark)
    pipeline.backfill(arguments.start, arguments.end, deployment.poll_interval_s)
    if arguments.consume:
        pipeline.drain_topics()


def _run_snapshot(spark: SparkSession, arguments: argparse.Namespace) -> None:
    write_snapshot(
        DeploymentConfig.from_file(arguments.config).pipeline(spark), arguments.data_dir
    )


def _list_superseded_folders(
    spark: SparkSession, arguments: argparse.Namespace
) -> None:
    for folder in VersionedTable(spark, arguments.table).superseded_folders():
        print(folder)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"{text} is neither true nor false")
    return text.lower() == "true"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
