"""Run a batch job, a streaming job or a query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from claimwright.context import RunContext
from claimwright.jobs.etl import (
    run_claims_etl,
    run_folder_etl,
    run_partial_file_etl,
    run_reject_export,
    run_upload_etl,
)
from claimwright.jobs.folder_ingest import run_folder_ingest
from claimwright.jobs.incremental import run_incremental_etl
from claimwright.jobs.ingest import run_claim_lineage, run_validated_ingest
from claimwright.jobs.intake import (
    run_arrival_trigger,
    run_error_routing,
    run_schema_merge,
)
from claimwright.jobs.maintenance import run_compaction, run_erasure
from claimwright.jobs.monitoring import run_alarm_evaluation, run_log_metrics
from claimwright.jobs.post_processing import run_post_processing
from claimwright.jobs.privacy import (
    run_claim_sanitizing,
    run_encryption,
    run_key_rotation,
    run_log_sanitizing,
)
from claimwright.jobs.quarantine import run_quarantine_replay
from claimwright.jobs.scoring import run_claim_scoring, run_model_training
from claimwright.jobs.validation import (
    run_file_validation,
    run_folder_validation,
    run_requested_validation,
)
from claimwright.jobs.warehouse import run_provider_load, run_warehouse_load
from claimwright.operators.rulebook import Rulebook
from claimwright.plans.staging import work_scope
from claimwright.queries import (
    analytics,
    curation,
    intake,
    monitoring,
    parties,
    predictions,
    streams,
    validation,
)
from claimwright.session import build_session
from claimwright.sources.tables import read_table, stream_table
from claimwright.streaming.base import StreamJob
from claimwright.streaming.claims import ClaimUpsert, DailySummary, PatientRisk
from claimwright.streaming.dashboards import LogDashboard, MetricDashboard
from claimwright.streaming.ingest import ClaimsIngest, ValidatedIngest
from claimwright.streaming.monitoring import AlarmMonitor, LogMetrics
from claimwright.streaming.runs import ArrivalTrigger, RunStatus, UnstartedArrivals

TICK_INTERVAL_SECONDS = 60

JOBS = {
    "claims-etl": run_claims_etl,
    "upload-etl": run_upload_etl,
    "folder-etl": run_folder_etl,
    "partial-file-etl": run_partial_file_etl,
    "incremental-etl": run_incremental_etl,
    "reject-export": run_reject_export,
    "arrival-trigger": run_arrival_trigger,
    "schema-merge": run_schema_merge,
    "file-validation": run_file_validation,
    "folder-validation": run_folder_validation,
    "requested-validation": run_requested_validation,
    "validated-ingest": run_validated_ingest,
    "folder-ingest": run_folder_ingest,
    "quarantine-replay": run_quarantine_replay,
    "claim-lineage": run_claim_lineage,
    "model-training": run_model_training,
    "claim-scoring": run_claim_scoring,
    "post-processing": run_post_processing,
    "warehouse-load": run_warehouse_load,
    "provider-load": run_provider_load,
    "compaction": run_compaction,
    "erasure": run_erasure,
    "encryption": run_encryption,
    "key-rotation": run_key_rotation,
    "claim-sanitizing": run_claim_sanitizing,
    "log-sanitizing": run_log_sanitizing,
    "log-metrics": run_log_metrics,
    "alarm-evaluation": run_alarm_evaluation,
    "error-routing": run_error_routing,
}

STREAMS = {
    "claims-ingest": ClaimsIngest,
    "validated-ingest": ValidatedIngest,
    "arrival-trigger": ArrivalTrigger,
    "run-status": RunStatus,
    "unstarted-arrivals": UnstartedArrivals,
    "claim-upsert": ClaimUpsert,
    "patient-risk": PatientRisk,
    "daily-summary": DailySummary,
    "log-metrics": LogMetrics,
    "log-dashboard": LogDashboard,
    "metric-dashboard": MetricDashboard,
    "alarms": AlarmMonitor,
}

QUERIES = {
    name: function
    for module in (
        curation,
        intake,
        validation,
        analytics,
        parties,
        monitoring,
        streams,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def file_bytes(path: str) -> bytes:
    """Read a key or secret from a file, since command-line arguments are visible to other users."""
    return Path(path).read_bytes()


# Maps job and query parameter names to CLI options as (flag, type, help).
OPTIONS = {
    "input_dir": ("--input", str, "folder to read from"),
    "data_dir": ("--input", str, "folder of the input tables"),
    "output_dir": ("--output", str, "folder to write below"),
    "since": ("--since", instant, "take only what came in from this time on"),
    "before": ("--before", instant, "take only what came in before this time"),
    "start": ("--start", instant, "first instant of the period"),
    "end": ("--end", instant, "last instant of the period"),
    "table": ("--table", str, "name of the catalog table"),
    "buckets": ("--buckets", int, "number of buckets of a new table"),
    "profile_path": ("--profile", str, "TOML file with the rule set"),
    "salt": ("--salt", str, "text that determines the draw"),
    "rulebook": (
        "--rules",
        str,
        "TOML file with date formats, null words, statuses and custom rules",
    ),
    "model_dir": ("--models", str, "folder of the saved models"),
    "allowed_delay": (
        "--allowed-delay",
        minutes,
        "minutes within which a row must be received to count",
    ),
    "state_partitions": (
        "--state-partitions",
        int,
        "number of partitions of a new stream's state",
    ),
    "key": ("--key-file", file_bytes, "file with the 32 bytes of the AES key"),
    "new_key": (
        "--new-key-file",
        file_bytes,
        "file with the 32 bytes of the next AES key",
    ),
    "secret": ("--secret-file", file_bytes, "file with the secret for tokens"),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("claimwright").setLevel(logging.INFO)
    arguments.clock = lambda: RunContext(
        arguments.as_of or datetime.now(UTC), arguments.environment
    )
    arguments.context = arguments.clock()
    spark = build_session(f"claimwright {arguments.name}")
    # Custom rules are Spark expressions, so loading them requires an active session.
    if getattr(arguments, "rulebook", None):
        arguments.rulebook = Rulebook.load(arguments.rulebook)
    with work_scope():
        arguments.run(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimwright", description=__doc__)
    kind_parsers = parser.add_subparsers(dest="kind", required=True)

    def add_commands(
        kind: str, summary: str, targets: dict, run: Callable
    ) -> dict[Callable, argparse.ArgumentParser]:
        subparsers = kind_parsers.add_parser(kind, help=summary).add_subparsers(
            dest="name", metavar="NAME", required=True
        )
        commands = {}
        for name, target in targets.items():
            doc = inspect.getdoc(target)
            command = subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            )
            command.add_argument(
                "--environment",
                default="dev",
                help="name stamped on reports and events",
            )
            command.add_argument(
                "--as-of", type=instant, help="the time to judge by (default: now)"
            )
            command.set_defaults(run=partial(run, target))
            commands[target] = command
        return commands

    for job, command in add_commands("job", "run a batch job", JOBS, _call).items():
        _add_options(command, job)
    for query, command in add_commands(
        "query", "show or save the result of a query", QUERIES, _run_query
    ).items():
        _add_options(command, query)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
    for job_class, command in add_commands(
        "stream", "run a streaming job", STREAMS, _run_stream
    ).items():
        _add_options(command, job_class)
        command.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="folder of growing input tables",
        )
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, e.g. '1 minute' (default: catch up)",
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            help="the most new files of a table that one batch takes",
        )
    return parser


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name in OPTIONS:
            flag, converter, help_text = OPTIONS[name]
            required = parameter.default is parameter.empty
            command.add_argument(
                flag, dest=name, type=converter, help=help_text, required=required
            )


def _call(function: Callable, spark: SparkSession, arguments: argparse.Namespace):
    """Call a job, query or streaming job class with the CLI arguments that match its signature."""
    kwargs = {
        name: getattr(arguments, name, None)
        for name in inspect.signature(function).parameters
    }
    return function(
        spark, **{name: value for name, value in kwargs.items() if value is not None}
    )


def _run_query(
    query: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> None:
    result = _call(query, spark, arguments)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)


def _run_stream(
    job_class: type[StreamJob], spark: SparkSession, arguments: argparse.Namespace
) -> None:
    arguments.read_rows = partial(read_table, spark, arguments.input_dir, "claim_rows")
    job = _call(job_class, spark, arguments)
    sources = [
        stream_table(spark, arguments.input_dir, name, arguments.files_per_batch)
        for name in job.inputs
    ]
    if not arguments.every:
        job.catch_up(*sources)
        job.tick()
        return
    queries = job.start(*sources, interval=arguments.every)
    while not spark.streams.awaitAnyTermination(TICK_INTERVAL_SECONDS):
        # Skip the tick during a backlog so unprocessed data points are not treated as missing.
        if not any(query.status["isDataAvailable"] for query in queries):
            with work_scope():
                job.tick()
