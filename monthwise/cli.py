"""Command-line interface: ``python -m monthwise list | run <job> | stream <name>``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from monthwise import plans
from monthwise.schemas import TABLE_SCHEMAS
from monthwise.session import build_session, releasing_intermediates
from monthwise.sources.csv_files import write_csv
from monthwise.streaming import errors, features, panel

_STREAMING_JOBS = {
    "panel": panel.maintain_panel,
    "volume": panel.maintain_monthly_volume,
    "features": features.maintain_features,
    "errors": errors.match_forecast_errors,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of ``monthwise.plans`` that takes a session and a data folder."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("monthwise").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
    elif args.command == "run":
        job = discover_jobs()[args.job]
        options = dict(args.options)
        try:
            inspect.signature(job).bind(None, args.data, **options)
        except TypeError as error:
            parser.error(
                f"{args.job}: {error}; its options are {list(inspect.signature(job).parameters)[2:]}"
            )
        spark = build_session(args.master)
        with releasing_intermediates(spark):
            _output_result(job(spark, args.data, **options), args.result)
    elif (args.name == "errors") != bool(args.forecasts):
        parser.error("--forecasts goes with the 'errors' stream, and only with it")
    else:
        _run_stream(build_session(args.master), args)


def _output_result(result: DataFrame, path: str | None) -> None:
    if not path:
        result.show(truncate=40)
    elif path.rstrip("/").lower().endswith(".csv"):
        print(write_csv(result, path))
    else:
        result.write.parquet(path)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    input_dirs = {"kpi_reports": args.reports, "forecast_points": args.forecasts}
    streams = [
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", args.files_per_batch)
        .parquet(path)
        for table, path in input_dirs.items()
        if path
    ]
    _STREAMING_JOBS[args.name](*streams, args.output, args.every).awaitTermination()


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="monthwise",
        description="Analyse and forecast monthly KPI panels on Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs")

    run_parser = subparsers.add_parser("run", help="run a batch job")
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="name=value",
        help="job options, as JSON or text",
    )
    run_parser.add_argument("--data", default=".", help="the folder of input tables")
    run_parser.add_argument(
        "--result",
        help="write the result here instead of showing it: CSV for *.csv, else Parquet",
    )

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current from folders of arriving Parquet files"
    )
    stream_parser.add_argument("name", choices=list(_STREAMING_JOBS))
    stream_parser.add_argument(
        "--reports", required=True, help="the folder in which reports land"
    )
    stream_parser.add_argument(
        "--forecasts", help="the folder in which forecast points land"
    )
    stream_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the table and the stream's checkpoint",
    )
    stream_parser.add_argument(
        "--every",
        help="for example '5 minutes'; by default, stop once the present files are done",
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    return parser
