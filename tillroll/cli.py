"""Command-line interface. Flags are generated from each query's or job's keyword parameters."""

import argparse
import inspect
import logging
import shlex
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import QUERIES, STREAM_JOBS, open_job
from tillroll.loads.landed import refresh_report
from tillroll.loads.publish import (
    publish_archive,
    publish_by_event_time,
    publish_load_test,
    to_messages,
)
from tillroll.loads.reports import REPORT_TABLE, publish_daily_report
from tillroll.session import build_session, scratch_scope
from tillroll.sinks.database import open_database
from tillroll.sinks.redis import RedisMirror
from tillroll.sinks.table import Table
from tillroll.sources.generator import generate_orders
from tillroll.sources.tables import read_path, stream_path
from tillroll.sources.text_logs import stream_lines
from tillroll.sources.topic import Topic, open_topic
from tillroll.streaming.counters import CounterJob
from tillroll.streaming.job import DEFAULT_BATCH_SECONDS, StreamJob, preview
from tillroll.streaming.web import WebTraffic

_TOPIC_HELP = (
    "kafka://host:port/topic, or a folder of Parquet files that stands in for it"
)

# Inputs that a job's ``prepare`` can take besides the order topic: parameter name -> (help text, reader).
_PATH_INPUTS = {
    "access_lines": (
        "Parquet files of access-log lines",
        lambda spark, path: stream_path(spark, path, "access_lines"),
    ),
    "documents": (
        "Parquet files of documents",
        lambda spark, path: stream_path(spark, path, "documents"),
    ),
    "log_lines": ("folder of log files with one entry per line", stream_lines),
    "archive": (
        "the stored order log",
        lambda spark, path: read_path(spark, path, "order_archive"),
    ),
    "block_entries": (
        "the blocklist",
        lambda spark, path: read_path(spark, path, "block_entries"),
    ),
    "commits": (
        "the consumers' saved offsets",
        lambda spark, path: read_path(spark, path, "offset_commits"),
    ),
}

# Help text for keyword parameters that take an optional path.
_PATH_SETTINGS = {
    "target": "folder to keep the written tables and models in",
    "commits": "another table of saved offsets, such as a job's own",
    "landed": "store of the raw-landing job to load new messages from",
}


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and clean up its temporary files on exit."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.command(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = _Parser(
        prog="tillroll",
        description="Order-log and web-log analytics on Spark.",
        epilog="An argument @FILE stands for the flags written in that file.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_batch_commands(subparsers)
    _add_stream_commands(subparsers)
    _add_topic_commands(subparsers)
    return parser


def _add_batch_commands(subparsers) -> None:
    query_subparsers = _subcommands(
        subparsers, "run", "Run a query over a folder of input tables.", "QUERY"
    )
    for query in QUERIES:
        run_parser = _add_command(
            query_subparsers, query.__name__, query, command=_run, query=query
        )
        run_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        _add_settings(run_parser, query)
        _add_output(run_parser)

    report_parser = _add_command(
        subparsers, "daily-report", _daily_report, command=_daily_report
    )
    report_parser.add_argument("--source", required=True, help="the stored order log")
    report_parser.add_argument(
        "--target", required=True, help="folder for the detail and quarantine tables"
    )
    report_parser.add_argument(
        "--jdbc-url", help="default: the setting spark.tillroll.jdbcUrl"
    )
    report_parser.add_argument(
        "--table", default=REPORT_TABLE, help="default: %(default)s"
    )
    _add_output(report_parser)

    refresh_parser = _add_command(
        subparsers, "refresh-report", refresh_report, command=_refresh_report
    )
    refresh_parser.add_argument(
        "--details", required=True, help="the detail table's folder"
    )
    refresh_parser.add_argument(
        "--report", required=True, help="the report table's folder"
    )
    _add_settings(refresh_parser, refresh_report)
    _add_output(refresh_parser)

    export_parser = _add_command(subparsers, "export", _export, command=_export)
    export_parser.add_argument("--table", required=True, help="the table's folder")
    export_parser.add_argument(
        "--days",
        nargs="+",
        help="only these days (yyyyMMdd) of a table laid out by day",
    )
    _add_output(export_parser)


def _add_stream_commands(subparsers) -> None:
    job_subparsers = _subcommands(subparsers, "stream", "Run a streaming job.", "JOB")
    for name, job_class in STREAM_JOBS.items():
        job_parser = _add_command(
            job_subparsers, name, job_class, command=_stream, job=job_class
        )
        _add_store(job_parser)
        _add_settings(job_parser, job_class)
        _add_job_inputs(job_parser, job_class)

    show_parser = _add_command(subparsers, "show", _show, command=_show)
    _add_store(show_parser)
    _add_output(show_parser)

    _add_store(_add_command(subparsers, "compact", _compact, command=_compact))


def _add_topic_commands(subparsers) -> None:
    peek_parser = _add_command(subparsers, "peek", _peek, command=_peek)
    _add_topic(peek_parser)
    _add_trigger_options(peek_parser)

    for name, sender in {
        "publish": publish_archive,
        "load-test": publish_load_test,
    }.items():
        send_parser = _add_command(
            subparsers, name, sender, command=_send, sender=sender
        )
        send_parser.add_argument("--source", required=True, help="the stored order log")
        send_parser.add_argument("--target", required=True, help=_TOPIC_HELP)
        _add_settings(send_parser, sender)

    generate_parser = _add_command(subparsers, "generate", _generate, command=_generate)
    generate_parser.add_argument(
        "--target", help=f"{_TOPIC_HELP}; without it the messages are printed"
    )
    generate_parser.add_argument(
        "--count", type=int, default=100, help="default: %(default)s"
    )
    generate_parser.add_argument(
        "--speed",
        type=float,
        default=0.0,
        help="1 sends in real time; default: all at once",
    )
    _add_settings(generate_parser, generate_orders)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(
        args.query(spark, args.data, **_get_settings(args, args.query)), args
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = args.job(spark, args.store, **_get_settings(args, args.job))
    if getattr(args, "start_from", None):
        job.counters.seed(read_path(spark, args.start_from, "counter_store"))
    inputs = [_open_input(spark, args, name) for name in _input_names(args.job)]
    if args.once:
        job.catch_up(*inputs)
    else:
        job.start(*inputs, batch_seconds=args.batch_seconds).awaitTermination()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the stored result of a streaming job."""
    _output_result(open_job(spark, args.store).result(), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a stopped job's files and list its obsolete directories."""
    job = open_job(spark, args.store)
    job.compact()
    for table in job.tables():
        for obsolete_dir in table.leftovers():
            print(obsolete_dir)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a stored row-level table, such as landed messages, order details or quarantined records."""
    _output_result(Table(spark, args.table).read(args.days), args)


def _peek(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first raw messages of each micro-batch."""
    trigger = (
        {"availableNow": True}
        if args.once
        else {"processingTime": f"{args.batch_seconds} seconds"}
    )
    preview(_open_source_topic(args).stream(spark), **trigger).awaitTermination()


def _send(spark: SparkSession, args: argparse.Namespace) -> None:
    args.sender(
        spark, args.source, open_topic(args.target), **_get_settings(args, args.sender)
    )


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish synthetic orders to the topic, with event times starting now."""
    orders_df = generate_orders(
        spark, args.count, int(time.time()), **_get_settings(args, generate_orders)
    )
    if args.target:
        publish_by_event_time(orders_df, open_topic(args.target), args.speed)
    else:
        to_messages(orders_df).show(args.count, truncate=False)


def _daily_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and load the order archive, then write its daily KPIs to a database."""
    database = open_database(spark, args.target, args.jdbc_url)
    archive_df = read_path(spark, args.source, "order_archive")
    _output_result(
        publish_daily_report(archive_df, args.target, database, args.table), args
    )


def _refresh_report(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(
        refresh_report(
            spark, args.details, args.report, **_get_settings(args, refresh_report)
        ),
        args,
    )


def _subcommands(subparsers, name: str, summary: str, metavar: str):
    return subparsers.add_parser(
        name, help=summary, description=summary
    ).add_subparsers(required=True, metavar=metavar)


def _add_command(
    subparsers, name: str, doc_source: Callable, **defaults
) -> argparse.ArgumentParser:
    description = inspect.getdoc(doc_source).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(**defaults)
    return parser


def _add_store(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="folder of the job's tables and progress"
    )


def _keyword_defaults(func: Callable) -> dict:
    parameters = inspect.signature(func).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_settings(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, default in _keyword_defaults(func).items():
        if name == "mirror":
            arg_options = {
                "type": RedisMirror.from_url,
                "help": "redis://host:port/database to copy the counters to",
            }
        elif name in _PATH_SETTINGS:
            arg_options = {"help": _PATH_SETTINGS[name]}
        elif isinstance(default, bool):
            arg_options = {"action": "store_true"}
        elif isinstance(default, tuple):
            arg_options = {
                "nargs": "+",
                "type": type(default[0]),
                "help": "default: %(default)s",
            }
        else:
            arg_options = {"type": type(default), "help": "default: %(default)s"}
        parser.add_argument(_flag(name), default=default, **arg_options)


def _get_settings(args: argparse.Namespace, func: Callable) -> dict:
    return {name: getattr(args, name) for name in _keyword_defaults(func)}


def _flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _input_names(job_class: type[StreamJob]) -> list[str]:
    return list(inspect.signature(job_class.prepare).parameters)[1:]


def _add_job_inputs(
    parser: argparse.ArgumentParser, job_class: type[StreamJob]
) -> None:
    for name in _input_names(job_class):
        if name in _PATH_INPUTS:
            parser.add_argument(_flag(name), required=True, help=_PATH_INPUTS[name][0])
        else:
            _add_topic(parser)
    if issubclass(job_class, CounterJob):
        parser.add_argument(
            "--start-from", help="existing counters that a new store starts with"
        )
    if job_class is WebTraffic:
        parser.add_argument(
            "--plain-text",
            action="store_true",
            help="the access lines are a folder of log files",
        )
    _add_trigger_options(parser)


def _open_input(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> DataFrame | Topic:
    if getattr(args, "plain_text", False):
        return stream_lines(spark, args.access_lines).withColumnRenamed(
            "line", "log_line"
        )
    if name in _PATH_INPUTS:
        return _PATH_INPUTS[name][1](spark, getattr(args, name))
    return (
        _open_source_topic(args)
        if name == "topic"
        else _open_source_topic(args).stream(spark)
    )


def _add_topic(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help=_TOPIC_HELP)
    if parser.get_default("group") is None:
        parser.add_argument("--group", help="Kafka consumer group")
    parser.add_argument(
        "--start-at",
        choices=["latest", "earliest"],
        default="latest",
        help="in Kafka, at first start",
    )
    parser.add_argument(
        "--max-batch-messages",
        type=int,
        help="most messages to take from Kafka in one batch",
    )


def _open_source_topic(args: argparse.Namespace) -> Topic:
    return open_topic(
        args.source,
        group=args.group,
        start_at=args.start_at,
        max_batch_messages=args.max_batch_messages,
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--batch-seconds",
        type=float,
        default=DEFAULT_BATCH_SECONDS,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result as Parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print when there is no --output"
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)
