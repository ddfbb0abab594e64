"""Run the warehouse's jobs, or SQL over its tables and views, from the command line."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import AnalysisConfig, BusinessSettings
from tallyhouse.jobs import all_jobs, streams
from tallyhouse.plans.warehouse import TABLES, VIEWS, Warehouse
from tallyhouse.session import build_session, tune_shuffle_partitions
from tallyhouse.sources.reports import write_csv
from tallyhouse.sources.tables import Table

# Options accepted by only some jobs.
_JOB_OPTIONS = ("database", "salt", "scenarios", "spend_folder")


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:36}{job.__doc__.splitlines()[0]}"
            for name, job in all_jobs().items()
        )
    )


def _run_job(args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    options = _shared_options(args)
    parameters = inspect.signature(job).parameters
    is_stream = job.__module__ == streams.__name__
    if args.target:
        options["target"] = args.target
    elif "target" in parameters:
        raise SystemExit(
            f"{args.job} needs --target, the folder that holds what it updates"
        )
    if args.every:
        if not is_stream:
            raise SystemExit(
                f"--every applies to streaming jobs only, not to {args.job}"
            )
        options["interval"] = args.every
    if args.set and is_stream:
        raise SystemExit("No business setting applies to a streaming job")
    for name in _JOB_OPTIONS:
        if (value := getattr(args, name)) is not None:
            if name not in parameters:
                raise SystemExit(f"{args.job} takes no {name.replace('_', ' ')}")
            options[name] = value
    _output_result(job(_create_session(args), args.folder, **options), args)


def _run_sql(args: argparse.Namespace) -> None:
    warehouse = Warehouse(_create_session(args), args.folder, **_shared_options(args))
    for name in set(re.findall(r"\w+", args.query.lower())) & {*TABLES, *VIEWS}:
        warehouse.publish(name)
    _output_result(warehouse.spark.sql(args.query), args)


def _list_superseded(args: argparse.Namespace) -> None:
    for folder in Table(build_session(), args.table).superseded_folders():
        print(folder)


def _create_session(args: argparse.Namespace) -> SparkSession:
    spark = build_session()
    tune_shuffle_partitions(spark, args.folder)
    return spark


def _shared_options(args: argparse.Namespace) -> dict:
    options = {"config": AnalysisConfig(args.as_of)} if args.as_of else {}
    return options | (
        {"settings": BusinessSettings(**dict(args.set))} if args.set else {}
    )


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    field_types = {field.name: field.type for field in fields(BusinessSettings)}
    if name not in field_types or (
        field_types[name] is bool and value not in ("true", "false")
    ):
        choices = ", ".join(
            f"{name} ({type_.__name__})" for name, type_ in field_types.items()
        )
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE with one of {choices}")
    return name, (
        value == "true" if field_types[name] is bool else field_types[name](value)
    )


def _scenarios(path: str) -> dict[str, BusinessSettings]:
    return {
        name: BusinessSettings(**overrides)
        for name, overrides in json.loads(_content(path)).items()
    }


def _content(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").strip()


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        write_csv(result, args.csv)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run a job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("--target", help="folder for what the job stores or exports")
    run.add_argument("--every", help='keep a streaming job running, e.g. "5 minutes"')
    run.add_argument("--database", help="database of the catalog to publish to")
    run.add_argument(
        "--salt-file", dest="salt", type=_content, help="file with the secret salt"
    )
    run.add_argument(
        "--scenarios", type=_scenarios, help="JSON file of settings by scenario name"
    )
    run.add_argument("--spend-folder", help="folder that holds marketing_spend.parquet")

    sql = commands.add_parser("sql", help="run Spark SQL over the tables and views")
    sql.set_defaults(command=_run_sql)
    sql.add_argument("query")

    for command in (run, sql):
        command.add_argument("folder", help="an export, or a built warehouse")
        command.add_argument(
            "--as-of", type=date.fromisoformat, help="analysis date, YYYY-MM-DD"
        )
        command.add_argument(
            "--set",
            type=_setting,
            action="append",
            help="business setting, e.g. holding_rate=0.18",
        )
        output = command.add_mutually_exclusive_group()
        output.add_argument(
            "--show", type=int, default=40, help="rows of the result to print"
        )
        output.add_argument("--csv", help="new folder to write the result to")
        output.add_argument("--parquet", help="new folder to write the result to")

    superseded = commands.add_parser(
        "superseded", help="list the folders a table no longer reads"
    )
    superseded.set_defaults(command=_list_superseded)
    superseded.add_argument("table", help="path of a stored table")
    return parser
