"""Command-line interface. Run `python -m holdfast --help` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import reduce
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from holdfast import plans
from holdfast.plans.exports import refresh_feeds
from holdfast.plans.loading import load_customers
from holdfast.plans.main_run import ChurnRun
from holdfast.plans.retention import plan_for_request
from holdfast.session import build_session
from holdfast.settings import RunSettings, StreamSettings
from holdfast.sources.deliveries import read_deliveries
from holdfast.sources.text_service import TextService, chat_service
from holdfast.storage import Folder
from holdfast.streaming.deliveries import watch_folder
from holdfast.wording import DEFAULT_POLICIES, Policies


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"holdfast: {error}") from error


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public DataFrame functions in `holdfast.plans` that require only `spark` and `data_dir`."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required = [
                param_name
                for param_name, param in signature.parameters.items()
                if param.default is param.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                jobs[name] = function
    return jobs


def _run(options: argparse.Namespace) -> None:
    settings = _load_settings(options)
    service = _create_text_service(options)
    spark = _create_session(options)
    policies = (
        Policies.from_table(spark.read.parquet(options.policies))
        if options.policies
        else DEFAULT_POLICIES
    )
    run = ChurnRun(Folder(spark, options.output), settings, policies, service)
    if options.source == "csv":
        ranked_df = run.on_paths(options.input)
    else:
        read = spark.read.parquet if options.source == "parquet" else spark.read.table
        ranked_df = run.on_table(
            reduce(DataFrame.unionByName, map(read, options.input))
        )
    ranked_df.orderBy("rank_no").show()


def _load(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    deliveries = read_deliveries(spark, options.input)
    output_path = Folder(spark, options.output)
    print(
        f"{load_customers(deliveries, output_path, dedup=not options.keep_duplicates).count()} records loaded"
    )


def _watch(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    stream = watch_folder(
        Folder(spark, options.input),
        Folder(spark, options.output),
        StreamSettings(options.every),
    )
    print(f"{stream.result().count()} records loaded so far")


def _feeds(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    refresh_feeds(Folder(spark, options.exports), Folder(spark, options.output))


def _ask(options: argparse.Namespace) -> None:
    request = json.loads(options.request.read_bytes())
    thresholds = _load_settings(options).limits
    response = plan_for_request(
        _create_session(options),
        options.data,
        request,
        _create_text_service(options),
        options.model,
        thresholds,
    )
    print(json.dumps(response.asDict(), ensure_ascii=False, indent=2))


def _list(options: argparse.Namespace) -> None:
    for name, job in sorted(get_jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _job(options: argparse.Namespace) -> None:
    if (job := get_jobs().get(options.name)) is None:
        raise ValueError(f"there is no job {options.name!r}; see 'holdfast list'")
    job_params = inspect.signature(job).parameters
    settings = _load_settings(options)
    flags = {
        "out_dir": options.output,
        "model_dir": options.model,
        "level": options.level,
        "count": options.count,
        "stream": options.every and StreamSettings(options.every),
        "service": _create_text_service(options),
    }
    job_kwargs = {name: value for name, value in flags.items() if value is not None}
    if unsupported := [name for name in job_kwargs if name not in job_params]:
        raise ValueError(f"{options.name} takes no {', '.join(unsupported)}")
    settings_kwargs = {"settings": settings} | {
        name: getattr(settings, name) for name in ("training", "limits", "grading")
    }
    job_kwargs |= {
        name: value for name, value in settings_kwargs.items() if name in job_params
    }
    job(_create_session(options), options.data, **job_kwargs).show()


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _load_settings(options: argparse.Namespace) -> RunSettings:
    return (
        RunSettings.from_dict(json.loads(options.settings.read_bytes()))
        if options.settings
        else RunSettings()
    )


def _create_text_service(options: argparse.Namespace) -> TextService | None:
    return (
        chat_service(*options.service, options.service_key_variable)
        if options.service
        else None
    )


def _key_and_value(entry: str) -> tuple[str, str]:
    key, separator, value = entry.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {entry!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    spark_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_key_and_value,
        help="a Spark setting, as KEY=VALUE",
    )

    settings_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    settings_parser.add_argument(
        "--settings", type=Path, metavar="FILE", help="JSON file with run settings"
    )
    settings_parser.add_argument(
        "--service",
        nargs=2,
        metavar=("URL", "MODEL"),
        help="chat endpoint that writes plans",
    )
    settings_parser.add_argument(
        "--service-key-variable",
        metavar="NAME",
        help="the executors' variable that holds its key",
    )

    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run, "do the main run, or resume it", settings_parser)
    run.add_argument(
        "input",
        nargs="+",
        help="a folder of CSV files, or the files in order of precedence",
    )
    run.add_argument(
        "--source",
        choices=["csv", "parquet", "table"],
        default="csv",
        help="what the input is",
    )
    run.add_argument("--output", required=True)
    run.add_argument(
        "--policies",
        metavar="TABLE",
        help="Parquet table of labels and strategies per risk level",
    )

    load = add_command("load", _load, "merge CSV files into one table", spark_parser)
    load.add_argument(
        "input",
        nargs="+",
        help="a folder of CSV files, or the files in order of precedence",
    )
    load.add_argument("--output", required=True)
    load.add_argument(
        "--keep-duplicates",
        action="store_true",
        help="keep all of a customer's records",
    )

    watch = add_command(
        "watch",
        _watch,
        "append the CSV files that arrive in a folder to a table",
        spark_parser,
    )
    watch.add_argument("input")
    watch.add_argument("--output", required=True)
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch such as every "1 minute"',
    )

    feeds = add_command(
        "feeds",
        _feeds,
        "publish the dashboard's feeds from the newest exports",
        spark_parser,
    )
    feeds.add_argument("exports")
    feeds.add_argument("--output", required=True)

    ask = add_command(
        "ask", _ask, "analyse one customer and write their plan", settings_parser
    )
    ask.add_argument(
        "request", type=Path, help="JSON file with the customer's features"
    )
    ask.add_argument("data")
    ask.add_argument(
        "--model", metavar="FOLDER", help="a model saved by a training job"
    )

    job = add_command("job", _job, "run one job on a folder of tables", settings_parser)
    job.add_argument("name")
    job.add_argument("data")
    job.add_argument("--output", help="where a job that writes puts its outputs")
    job.add_argument(
        "--model", metavar="FOLDER", help="a model saved by a training job"
    )
    job.add_argument("--level", help="a risk level")
    job.add_argument("--count", type=int, help="the length of a top list")
    job.add_argument("--every", metavar="INTERVAL", help="keep a streaming job running")

    add_command("list", _list, "list the jobs")
    return parser
