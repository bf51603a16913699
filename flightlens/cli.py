"""Command-line interface. See ``python -m flightlens --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlens.errors import FlightlensError
from flightlens.functions.flights import (
    DELAY_THRESHOLD_MINUTES,
    DEFAULT_LABEL_RULE,
    LabelRule,
)
from flightlens.operators.weather import build_weather_lookup
from flightlens.plans.cleaning import merge_extracts
from flightlens.plans.study import STAGES, Study
from flightlens.plans.weather import enrich_and_store, enrich_by_origin
from flightlens.queries import (
    cleaning,
    evaluation,
    exploration,
    features,
    modelling,
    sampling,
    streams,
    weather,
)
from flightlens.session import build_session
from flightlens.sources.extracts import scan_csv_tree
from flightlens.sources.tables import read_table_at
from flightlens.storage.formats import scan_parquet, write_parquet
from flightlens.storage.workspace import scratch_scope

_QUERY_MODULES = (
    cleaning,
    exploration,
    sampling,
    weather,
    features,
    modelling,
    evaluation,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        width = max(map(len, get_jobs())) + 2
        for name, job in get_jobs().items():
            print(f"{name:{width}}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flightlens").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.action(spark, args).show()
    except FlightlensError as error:
        print(f"flightlens: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = get_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    if _rule(args) != DEFAULT_LABEL_RULE and "rule" not in job_params:
        raise FlightlensError(f"The job {args.job} does not take a label rule")
    kwargs = {
        name: value
        for name, value in {"out_dir": args.out, "rule": _rule(args)}.items()
        if name in job_params
    }
    return write_parquet(job(spark, args.data, **kwargs), f"{args.out}/result")


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    study = Study(spark, args.data, args.out, rule=_rule(args))
    if args.stage is None:
        return study.run(resume=not args.redo)
    study.run_stage(args.stage)
    return study.summary()


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return merge_extracts(scan_csv_tree(spark, args.data), args.out)


def _enrich(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    flights_df = scan_parquet(spark, args.data)
    weather_df = read_table_at(spark, args.weather, "weather_feed")
    job = enrich_by_origin if args.by_origin else enrich_and_store
    return job(flights_df, build_weather_lookup(weather_df), args.out)


def _rule(args: argparse.Namespace) -> LabelRule:
    return LabelRule(args.late_minutes, args.inclusive)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flightlens", description="Flight delay and weather analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' knows")

    def add_command(
        name: str, action: Callable[..., DataFrame], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("--data", required=True, help="folder to read")
        subparser.add_argument("--out", required=True, help="folder to write")
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run, "run one job and store its result")
    run_parser.add_argument("job", choices=get_jobs(), metavar="JOB")
    add_command(
        "merge", _merge, "stack all CSV extracts of a folder tree into one data set"
    )
    enrich_parser = add_command(
        "enrich", _enrich, "attach a weather file to a Parquet table of clean flights"
    )
    enrich_parser.add_argument(
        "--weather", required=True, help="daily airport weather, as CSV or Parquet"
    )
    enrich_parser.add_argument(
        "--by-origin",
        action="store_true",
        help="fill gaps within each origin and partition by it",
    )
    study_parser = add_command("study", _study, "run the study's unfinished stages")
    for subparser in (run_parser, study_parser):
        subparser.add_argument(
            "--late-minutes",
            type=float,
            default=DELAY_THRESHOLD_MINUTES,
            help="a longer delay is late",
        )
        subparser.add_argument(
            "--inclusive",
            action="store_true",
            help="a delay of just that long is late too",
        )
    stage_group = study_parser.add_mutually_exclusive_group()
    stage_group.add_argument("--stage", choices=STAGES, help="run this stage alone")
    stage_group.add_argument(
        "--redo", action="store_true", help="run finished stages again too"
    )
    return parser
