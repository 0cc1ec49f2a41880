"""Command-line interface: ``python -m uptake COMMAND``."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from uptake.plans import (
    audits,
    backtest,
    chained_models,
    evaluation,
    experiments,
    features,
    model_upkeep,
    propensity_jobs,
    saved_models,
    scoring,
    splits,
)
from uptake.plans.inputs import read_brand_allowlist
from uptake.plans.presets import FLAG_JOB, LABEL_JOB
from uptake.plans.reporting import publish_reports
from uptake.session import build_session
from uptake.sources.exports import export_table
from uptake.sources.schemas import FEED_SCHEMA, IDENTITY_CHECK, KEY, SCORE_LOG_SCHEMA
from uptake.sources.tables import read_parquet_stream, read_source
from uptake.streaming import feed, score_log
from uptake.streaming.running import run_available_now
from uptake.trees.model import PropensityModel

_JOB_MODULES = (
    propensity_jobs,
    chained_models,
    audits,
    features,
    splits,
    experiments,
    model_upkeep,
    saved_models,
    scoring,
    evaluation,
    backtest,
    feed,
    score_log,
)
_REPORT_ROWS_SHOWN = 400


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a data directory, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _assignment(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    try:
        return name, ast.literal_eval(
            {"true": "True", "false": "False"}.get(value, value)
        )
    except (ValueError, SyntaxError):
        return name, value


def _write_table(df: DataFrame, output_dir: str) -> DataFrame:
    written_df = export_table(df, output_dir)
    print(f"wrote {output_dir}")
    return written_df


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    logging.getLogger("uptake").setLevel(logging.INFO)
    result_df = discover_jobs()[options.job](spark, options.data, **dict(options.set))
    (_write_table(result_df, options.result) if options.result else result_df).show(
        truncate=40
    )


def _publish_result(result: propensity_jobs.JobResult, output_dir: str | None) -> None:
    for name, report_df in result.reports.items():
        print(name)
        report_df.show(_REPORT_ROWS_SHOWN, truncate=False)
    if output_dir:
        publish_reports(result.reports, f"{output_dir}/reports")
        _write_table(result.rows, f"{output_dir}/rows")


def _label_job(spark: SparkSession, options: argparse.Namespace) -> None:
    source_df = read_source(spark, options.source)
    brand_allowlist = read_brand_allowlist(read_source(spark, options.kept_brands))
    settings = LABEL_JOB.updated(dict(options.set))
    _publish_result(
        propensity_jobs.run_label_job(
            source_df, brand_allowlist, options.model_folder, settings
        ),
        options.output,
    )


def _flag_job(spark: SparkSession, options: argparse.Namespace) -> None:
    source_df = read_source(spark, options.source)
    brand_allowlist = read_brand_allowlist(read_source(spark, options.kept_brands))
    settings = FLAG_JOB.updated(dict(options.set))
    result = propensity_jobs.run_flag_job(
        source_df, brand_allowlist, options.truth_column, settings
    )
    if options.model_folder:
        result.model.save(
            spark, options.model_folder, settings=settings.boosting.as_notes()
        )
    _publish_result(result, options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    scored_df = PropensityModel.load(spark, options.model_folder).transform(
        read_source(spark, options.source)
    )
    _write_table(
        scored_df.select(*options.keep, "margin", "probability", "prediction"),
        options.output,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    schema = FEED_SCHEMA if options.stream in ("scores", "health") else SCORE_LOG_SCHEMA
    stream_df = read_parquet_stream(
        spark, options.source, schema, options.files_per_batch
    )
    match options.stream:
        case "scores":
            writers = feed.model_swap_writers(
                stream_df, options.model_folder, options.output
            )
        case "health":
            brand_allowlist = read_brand_allowlist(
                read_source(spark, options.kept_brands)
            )
            writers = feed.health_writers(stream_df, brand_allowlist, options.output)
        case "confusion":
            writers = score_log.confusion_writers(stream_df, options.output)
        case "prospects":
            writers = score_log.prospect_writers(stream_df, options.output)
        case _:
            writers = score_log.disagreement_writers(stream_df, options.output)
    if options.every:
        for writer in writers:
            writer.trigger(processingTime=options.every).start()
        spark.streams.awaitAnyTermination()
    else:
        run_available_now(*writers)


def _build_parser() -> argparse.ArgumentParser:
    table_help = "a Parquet path or a catalog table"
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(
        prog="uptake", description="Propensity modelling on subscriber tables."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable | None, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, "list the jobs that 'run' knows")

    run_parser = add_command(
        "run",
        _run,
        "run one job on a folder of tables and show its reports and first rows",
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    run_parser.add_argument("--result", help="a folder for the whole result")
    run_parser.add_argument(
        "--set",
        help="a further argument of the job, such as output=FOLDER",
        **assignment_kwargs,
    )

    label_parser = add_command(
        "label-job", _label_job, "train, save and test the model of who takes the offer"
    )
    flag_parser = add_command(
        "flag-job",
        _flag_job,
        "train and test the model of who passes the identity checks",
    )
    flag_parser.add_argument(
        "--truth-column",
        default=IDENTITY_CHECK,
        help="what precision and recall are judged by",
    )
    for job_parser in (label_parser, flag_parser):
        job_parser.add_argument("--source", required=True, help=table_help)
        job_parser.add_argument(
            "--kept-brands",
            required=True,
            help=f"{table_help} with the column brand_name",
        )
        job_parser.add_argument(
            "--model-folder",
            required=job_parser is label_parser,
            help="where the model replaces an older one",
        )
        job_parser.add_argument(
            "--output", help="a folder for the reports and the scored rows"
        )
        job_parser.add_argument(
            "--set",
            help="a setting, such as rounds=100 or sampling.test_share=0.3",
            **assignment_kwargs,
        )

    score_parser = add_command("score", _score, "score a table with a saved model")
    score_parser.add_argument("--source", required=True, help=table_help)
    score_parser.add_argument("--model-folder", required=True)
    score_parser.add_argument("--output", required=True)
    score_parser.add_argument(
        "--keep",
        nargs="+",
        default=[KEY],
        help="the columns to write next to the scores",
    )

    stream_parser = add_command("stream", _stream, "follow a folder of arriving files")
    stream_subparsers = stream_parser.add_subparsers(dest="stream", required=True)
    for name in ("scores", "health", "confusion", "prospects", "disagreements"):
        query_parser = stream_subparsers.add_parser(name)
        query_parser.add_argument(
            "--source", required=True, help="the folder in which Parquet files arrive"
        )
        query_parser.add_argument(
            "--output", required=True, help="the folder for results and progress"
        )
        query_parser.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute'; else catch up and stop",
        )
        query_parser.add_argument("--files-per-batch", type=int)
    stream_subparsers.choices["scores"].add_argument("--model-folder", required=True)
    stream_subparsers.choices["health"].add_argument("--kept-brands", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options.action(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
