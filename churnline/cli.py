"""Load, check and analyse telecom customer records."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnline.catalog import QUERIES
from churnline.jobs import (
    chains,
    export,
    file_load,
    maintenance,
    quarantine,
    registry,
    schema,
)
from churnline.jobs.migration import OUTCOME, Migration
from churnline.jobs.requests import read_requests_by_type
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.session import build_session
from churnline.sources.landing import LandingFolder
from churnline.sources.topics import FolderTopic, KafkaTopic, Topic
from churnline.storage import JdbcStore, LayeredStore, ParquetStore, TableStore
from churnline.streaming import alerts, monitors, profiles, resends, scoring
from churnline.streaming.live_analysis import read_live_analysis, start_live_analysis
from churnline.streaming.runner import TRIGGER_IMMEDIATE, TRIGGER_AVAILABLE_NOW
from churnline.streaming.tables import start_table_load
from churnline.streaming.watch_folder import watch_landing_folder
from churnline.workspace import new_run_folder

# Read from the environment so that it shows in no process list.
PASSWORD_VARIABLE = "CHURNLINE_DB_PASSWORD"

SHOWN_ROWS = 100


class Stream(NamedTuple):
    """How a stream is started and how its output is read."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    needs_tables: bool = False


STREAMS = {
    "hourly-churn": Stream(
        monitors.HOURLY_CHURN_MONITOR.start, monitors.HOURLY_CHURN_MONITOR.read
    ),
    "quality": Stream(monitors.QUALITY_MONITOR.start, monitors.QUALITY_MONITOR.read),
    "load-runs": Stream(monitors.TRAFFIC_MONITOR.start, monitors.read_load_runs),
    "drop-resends": Stream(resends.start_resend_filter, resends.read_kept),
    "live-analysis": Stream(start_live_analysis, read_live_analysis, needs_tables=True),
    "transitions": Stream(
        alerts.start_transitions, alerts.read_transitions, needs_tables=True
    ),
    "billing": Stream(
        alerts.start_billing_changes, alerts.read_billing_changes, needs_tables=True
    ),
    "scoring": Stream(scoring.start_scoring, scoring.read_scores, needs_tables=True),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("churnline").setLevel(options.log_level)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    return options.command(spark, options) or 0


def load_files(spark: SparkSession, options: Namespace) -> int:
    """Publish the JSON files of a folder to a topic. Fails if a line or file was not sent."""
    folder = LandingFolder(spark, options.input)
    topic = _build_topic(spark, options)
    if options.raw_lines:
        counts = file_load.publish_raw_lines(folder.parts(as_lines=True), topic)
    else:
        report = file_load.publish_folder(folder, topic)
        counts = report.counts_with_causes()
        if options.account:
            _save_report(report.account(), options.account)
        if options.failed_lines or not (
            options.account or report.failed_lines.isEmpty()
        ):
            _save_report(report.failed_lines, options.failed_lines)
    _save_report(file_load.with_total(counts), options.result)
    return 1 if file_load.log_total(counts).failed else 0


def watch_folder(spark: SparkSession, options: Namespace) -> None:
    """Publish each JSON file once as it lands in a folder."""
    folder = LandingFolder(spark, options.input)
    topic = _build_topic(spark, options)
    watch_landing_folder(
        folder,
        topic,
        options.output,
        *_checkpoint_and_trigger(options),
        options.files_per_batch,
    )


def load_tables(spark: SparkSession, options: Namespace) -> None:
    """Load a topic into the six customer tables, setting bad messages aside."""
    topic = _build_topic(spark, options)
    store = _build_table_store(spark, options)
    pace = (options.checkpoint, options.interval)
    start_table_load(topic, store, *pace, options.keep_keyless).awaitTermination()


def export_profiles(spark: SparkSession, options: Namespace) -> None:
    """Write a flat profile of every message to a folder of JSON lines."""
    topic = _build_topic(spark, options)
    stream = profiles.start_profile_export(
        topic, options.output, *_checkpoint_and_trigger(options), options.afresh
    )
    stream.awaitTermination()


def follow(spark: SparkSession, options: Namespace) -> None:
    """Run a monitor, filter or alert on a topic."""
    stream = STREAMS[options.stream]
    sources = [_build_topic(spark, options)]
    if stream.needs_tables:
        sources.append(_build_table_store(spark, options))
    stream.start(
        *sources, options.output, *_checkpoint_and_trigger(options)
    ).awaitTermination()


def show(spark: SparkSession, options: Namespace) -> None:
    """Read what a followed stream has found so far."""
    _output_result(STREAMS[options.stream].read(spark, options.output), options)


def build_analysis(spark: SparkSession, options: Namespace) -> None:
    """Go from a folder of JSON files, through a topic and six tables, to the churn view."""
    files = LandingFolder(spark, options.input).parts()
    _output_result(chains.build_analysis(files, options.output), options)


def create_schema(spark: SparkSession, options: Namespace) -> None:
    """Create the tables that are absent and, in a database, their indexes and the churn view."""
    schema.create_schema(_build_table_store(spark, options))


def export_customers(spark: SparkSession, options: Namespace) -> None:
    """Publish one record per stored customer."""
    export.publish_customers(
        _build_table_store(spark, options), _build_topic(spark, options)
    )


def apply_requests(spark: SparkSession, options: Namespace) -> None:
    """Apply the pending requests of one type. Inserts append; deletes need a destination."""
    store = _build_table_store(spark, options)
    requests = read_requests_by_type(_store(spark, options, "requests"), options.type)
    if options.type == "insert_user":
        _save_report(registry.insert_users(requests, store, Load()), options.result)
    elif options.type == "insert_project":
        _save_report(registry.insert_projects(requests, store, Load()), options.result)
    elif options.type == "delete_user":
        destination = _store(spark, options, "destination")
        outcomes = registry.delete_users(
            requests.select("usuario_id"), store, destination
        )
        _save_report(outcomes, options.result)
    else:
        destination = _store(spark, options, "destination")
        maintenance.delete_customers(requests.select(CUSTOMER_KEY), store, destination)


def merge_customers(spark: SparkSession, options: Namespace) -> None:
    """Write the customer table with the newest personal data from a topic."""
    store = _build_table_store(spark, options)
    destination = _store(spark, options, "destination")
    merged = maintenance.merge_customers(
        _build_topic(spark, options).read(), store, destination, Load()
    )
    _save_report(merged.groupBy("change_type").count(), options.result)


def reprocess_errors(spark: SparkSession, options: Namespace) -> None:
    """Load the sound records of the error table, and write those that still fail."""
    store = _build_table_store(spark, options)
    destination = _store(spark, options, "destination")
    _save_report(
        quarantine.reprocess_errors(store, destination, Load()), options.result
    )


def remove_copies(spark: SparkSession, options: Namespace) -> None:
    """Write the child tables without the copies that replays of the topic left."""
    maintenance.deduplicate_child_tables(
        _build_table_store(spark, options), _store(spark, options, "destination")
    )


def copy_tables(spark: SparkSession, options: Namespace) -> None:
    """Copy the tables to another folder or database, merging small files."""
    schema.copy_tables(
        _build_table_store(spark, options), _store(spark, options, "destination")
    )


def migrate_tables(spark: SparkSession, options: Namespace) -> None:
    """Copy the rows that meet the table rules into empty tables, and set the others aside."""
    source = _store(spark, options, "tables", options.source_name)
    destination = _store(spark, options, "destination", options.destination_name)
    outcomes = Migration(
        _with_base_store(source, options), destination, options.refused
    ).run()
    _save_report(outcomes.groupBy("table_name", OUTCOME).count(), options.result)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named report, model or job on a data folder."""
    _output_result(QUERIES[options.name](spark, options.data), options)


def _build_topic(spark: SparkSession, options: Namespace) -> Topic:
    if not options.brokers:
        return FolderTopic(spark, options.topic, options.files_per_batch)
    tolerant = not options.fail_on_lost_offsets
    return KafkaTopic(
        spark, options.brokers, options.topic, tolerant, dict(options.kafka_option)
    )


def _store(
    spark: SparkSession,
    options: Namespace,
    role: str,
    names: Sequence[tuple[str, str]] = (),
) -> TableStore:
    if (place := getattr(options, role)) is None:
        raise SystemExit(f"This command needs --{role}")
    if not place.startswith("jdbc:"):
        return ParquetStore(spark, place, dict(names))
    connection = dict(options.jdbc_option)
    if PASSWORD_VARIABLE in os.environ:
        connection["password"] = os.environ[PASSWORD_VARIABLE]
    in_database = dict([*options.table_name, *names])
    return JdbcStore(spark, place, connection, options.text_type, in_database)


def _build_table_store(spark: SparkSession, options: Namespace) -> TableStore:
    return _with_base_store(_store(spark, options, "tables"), options)


def _with_base_store(store: TableStore, options: Namespace) -> TableStore:
    return (
        LayeredStore(_store(store.spark, options, "base"), store)
        if options.base
        else store
    )


def _checkpoint_and_trigger(options: Namespace) -> tuple[str, str]:
    return options.checkpoint, options.interval or TRIGGER_IMMEDIATE


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(SHOWN_ROWS, truncate=False)


def _save_report(report: DataFrame, path: str | None) -> None:
    """Save the whole report of a job that changed data, which no second run could give again."""
    spark = report.sparkSession
    path = path or new_run_folder(spark, "report")
    report.write.parquet(path)
    spark.read.parquet(path).show(SHOWN_ROWS, truncate=False)
    print(f"The whole table is in {path}")


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    files, topic, tables, destination, stream, output, result = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    repeated = {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "NAME=VALUE",
    }
    files.add_argument(
        "--input", required=True, help="folder of JSON files, or one such file"
    )
    topic.add_argument(
        "--topic", required=True, help="a folder, or with --brokers a Kafka topic"
    )
    topic.add_argument("--brokers", help="Kafka bootstrap servers")
    topic.add_argument(
        "--kafka-option", **repeated, help="such as maxOffsetsPerTrigger=1000000"
    )
    topic.add_argument("--fail-on-lost-offsets", action="store_true")
    topic.add_argument(
        "--files-per-batch", type=int, help="limit for streams that read a folder"
    )
    tables.add_argument("--tables", help="data folder or JDBC URL")
    tables.add_argument(
        "--base", help="read-only tables that those in --tables continue"
    )
    tables.add_argument(
        "--jdbc-option", **repeated, help=f"the password is ${PASSWORD_VARIABLE}"
    )
    tables.add_argument(
        "--text-type", default="TEXT", help="the database's type for long text"
    )
    tables.add_argument(
        "--table-name", **repeated, help="such as registry_users=accounts"
    )
    destination.add_argument(
        "--destination", help="data folder or JDBC URL for the new tables"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    stream.add_argument("--interval", help='time between batches, such as "30 seconds"')
    stream.add_argument(
        "--until-caught-up",
        dest="interval",
        action="store_const",
        const=TRIGGER_AVAILABLE_NOW,
    )
    output.add_argument(
        "--output", required=True, help="the folder that the job writes to"
    )
    result.add_argument("--result", help="write the result to this Parquet folder")

    parser = ArgumentParser(prog="churnline", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *groups: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = command.__doc__
        added = commands.add_parser(name, parents=groups, help=about, description=about)
        added.set_defaults(command=command)
        return added

    load = add(load_files, files, topic, result)
    mode = load.add_mutually_exclusive_group()
    mode.add_argument(
        "--raw-lines", action="store_true", help="send each line without parsing it"
    )
    mode.add_argument(
        "--account", help="write one table of all files and refused lines here"
    )
    load.add_argument(
        "--failed-lines", help="write the refused lines to this Parquet folder"
    )
    add(watch_folder, files, topic, output, stream)
    add(load_tables, topic, tables, stream).add_argument(
        "--keep-keyless",
        action="store_true",
        help="also load messages without a customer id",
    )
    add(export_profiles, topic, output, stream).add_argument(
        "--afresh",
        action="store_true",
        help="rebuild from the earliest message; else resume",
    )
    add(follow, topic, tables, output, stream).add_argument("stream", choices=STREAMS)
    add(show, output, result).add_argument("stream", choices=STREAMS)
    add(build_analysis, files, output, result)
    add(create_schema, tables)
    add(export_customers, tables, topic)
    apply = add(apply_requests, tables, destination, result)
    apply.add_argument(
        "type",
        choices=["insert_user", "insert_project", "delete_user", "delete_customer"],
    )
    apply.add_argument(
        "--requests", required=True, help="where the change_requests table is"
    )
    add(merge_customers, topic, tables, destination, result)
    add(reprocess_errors, tables, destination, result)
    add(remove_copies, tables, destination)
    add(copy_tables, tables, destination)
    migrate = add(migrate_tables, tables, destination, result)
    migrate.add_argument(
        "--refused", required=True, help="folder for the rows that break a rule"
    )
    migrate.add_argument("--source-name", **repeated, help="a table's name in --tables")
    migrate.add_argument(
        "--destination-name", **repeated, help="a table's name in --destination"
    )

    names = add(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in QUERIES.items():
        summary = function.__doc__.splitlines()[0].replace("%", "%%")
        named = names.add_parser(
            name, parents=[result], help=summary, description=function.__doc__
        )
        named.add_argument("--data", required=True, help="data folder")
    return parser
