"""The command line: load a warehouse, query it, and run jobs on it."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import CATEGORY_TYPES, to_ddl
from wardline.jobs import JOBS, Job
from wardline.plans.refresh import refresh
from wardline.plans.removals import erase_expired, withdraw_files
from wardline.plans.replays import import_extract
from wardline.plans.silver import load_categories, repair_fact
from wardline.session import build_session
from wardline.sources.datasets import Extract
from wardline.sources.files import WRITE_OPTIONS, Location
from wardline.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its result, if any, or write it to `--output` as Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print(format_job_list())
        return
    if args.command == "run":
        try:
            args.options = parse_job_options(JOBS[args.job], args.options)
        except ValueError as exc:
            parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    result = args.action(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.options(**WRITE_OPTIONS).parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def format_job_list() -> str:
    """List each job with the first line of its docstring, grouped by package."""
    lines = []
    for package, jobs in groupby(
        JOBS.values(), lambda job: job.__module__.split(".")[1]
    ):
        lines.append(f"{package}:")
        lines += [
            f"  {job.__name__:38}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments using the job's type annotations."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    parameters.pop("on_batch", None)
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            valid_options = ", ".join(parameters) or "none"
            raise ValueError(
                f"{job.__name__} has no option {name!r}. Its options: {valid_options}."
            )
        options[name] = _parse_option(
            raw_value, parameters[name].annotation.removesuffix(" | None")
        )
    return options


def _parse_option(raw_value: str, type_name: str) -> object:
    if type_name == "str":
        return raw_value
    if type_name == "date":
        return date.fromisoformat(raw_value)
    if type_name == "datetime":
        timestamp = datetime.fromisoformat(raw_value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    try:
        return ast.literal_eval(raw_value)
    except (SyntaxError, ValueError):
        raise ValueError(f"Cannot read {raw_value!r} as {type_name}.") from None


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return refresh(
        spark,
        args.landing,
        args.warehouse,
        prefix=args.prefix,
        files_per_batch=args.files_per_batch or None,
        by_name=args.by_name,
        infer=args.infer,
    )


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    import_extract(
        Extract(Location(spark, args.extract)), warehouse, instalment=args.instalment
    )


def _load_categories(spark: SparkSession, args: argparse.Namespace) -> None:
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    load_categories(
        _open_existing_warehouse(spark, args),
        reader.csv(args.file, to_ddl(CATEGORY_TYPES)),
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return repair_fact(_open_existing_warehouse(spark, args))


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return erase_expired(
        _open_existing_warehouse(spark, args), _parse_option(args.before, "datetime")
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files = spark.createDataFrame([(name,) for name in args.files], "file_id string")
    return withdraw_files(_open_existing_warehouse(spark, args), files)


def _status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _open_existing_warehouse(spark, args).table_counts()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_existing_warehouse(spark, args).compact()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _open_existing_warehouse(spark, args).register()
    return spark.sql(args.statement)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return JOBS[args.job](spark, args.data, **args.options)


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    if not Warehouse.exists_at(Location(spark, args.warehouse)):
        raise SystemExit(
            f"There is no warehouse at {args.warehouse}. Start one with `refresh`."
        )
    return Warehouse(spark, args.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    prefix_parser = argparse.ArgumentParser(add_help=False)
    prefix_parser.add_argument(
        "--prefix", help="put before the namespaces of a new warehouse"
    )

    parser = argparse.ArgumentParser(prog="wardline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs that `run` knows")

    command = commands.add_parser(
        "refresh",
        parents=[prefix_parser, output_parser],
        help="load new files and rebuild the KPI table",
    )
    command.add_argument(
        "landing", help="holds the folders visit, patient, hospital, diagnosis"
    )
    command.add_argument("warehouse")
    command.add_argument(
        "--files-per-batch", type=int, default=1, help="0 for all (default: 1)"
    )
    command.add_argument(
        "--by-name", action="store_true", help="allow moved and added columns"
    )
    command.add_argument(
        "--infer", action="store_true", help="take the columns from the files"
    )
    command.set_defaults(action=_refresh)

    command = commands.add_parser(
        "import-history",
        parents=[prefix_parser],
        help="append an extract's raw tables to bronze",
    )
    command.add_argument("extract")
    command.add_argument("warehouse")
    command.add_argument(
        "--instalment", type=int, default=1, help="each is taken only once"
    )
    command.set_defaults(action=_import_history)

    command = commands.add_parser(
        "load-categories", help="replace the disease categories"
    )
    command.add_argument(
        "file", help="CSV with the header diagnosis_desc,diagnosis_category"
    )
    command.add_argument("warehouse")
    command.set_defaults(action=_load_categories)

    command = commands.add_parser(
        "repair",
        parents=[output_parser],
        help="fill in visits whose dimension rows came late",
    )
    command.add_argument("warehouse")
    command.set_defaults(action=_repair)

    command = commands.add_parser(
        "erase",
        parents=[output_parser],
        help="erase the patients not heard of since a given time",
    )
    command.add_argument("warehouse")
    command.add_argument(
        "before", help="a day or time, in UTC unless it says otherwise"
    )
    command.set_defaults(action=_erase)

    command = commands.add_parser(
        "withdraw", parents=[output_parser], help="undo loaded visit files"
    )
    command.add_argument("warehouse")
    command.add_argument("files", nargs="+", help="paths within the visit folder")
    command.set_defaults(action=_withdraw)

    command = commands.add_parser(
        "status", parents=[output_parser], help="count each table's rows"
    )
    command.add_argument("warehouse")
    command.set_defaults(action=_status)

    command = commands.add_parser(
        "compact", help="rewrite silver without its replaced rows"
    )
    command.add_argument("warehouse")
    command.set_defaults(action=_compact)

    command = commands.add_parser(
        "sql", parents=[output_parser], help="query the warehouse's tables"
    )
    command.add_argument("warehouse")
    command.add_argument("statement")
    command.set_defaults(action=_sql)

    command = commands.add_parser("run", parents=[output_parser], help="run one job")
    command.add_argument("job", choices=JOBS, metavar="job")
    command.add_argument("data", help="a warehouse or an extract")
    command.add_argument("options", nargs="*", metavar="name=value")
    command.set_defaults(action=_run)
    return parser
