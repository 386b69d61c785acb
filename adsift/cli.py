"""Command-line interface: ``python -m adsift JOB DATA_DIR [options]``. Options come from each job's signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from adsift import plans, streaming
from adsift.sources.tables import SchemaError

Job = Callable[..., DataFrame]

# Spark config tuned for these jobs. Results don't depend on it, so any other session works too.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def _discover_jobs() -> dict[str, Job]:
    """Collect the job functions exported via ``__all__`` by the modules in ``plans`` and ``streaming``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


JOBS = _discover_jobs()


def _timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# argparse kwargs by type annotation. Other types, such as site profiles, can only be passed from Python.
_OPTION_TYPES = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    datetime: {"type": _timestamp},
    datetime | None: {"type": _timestamp},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="adsift", description="Run one job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result-dir",
            help="save the returned rows here as Parquet, instead of showing some",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if type_kwargs := _OPTION_TYPES.get(parameter.annotation):
                has_default = parameter.default is not parameter.empty
                usage_kwargs = (
                    {"default": parameter.default, "help": "default: %(default)s"}
                    if has_default
                    else {"required": True}
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **type_kwargs,
                    **usage_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adsift").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("adsift")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        result_df = job(spark, **options)
    except SchemaError as error:
        parser.exit(1, f"{error}\n")
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
