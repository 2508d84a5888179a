"""CLI for running, streaming and querying jobs, and for inspecting and maintaining their output."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import reprlib
import sys
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from framevec.encoders import EncoderCatalog
from framevec.errors import ConfigError, SetupError
from framevec.features import FEATURES
from framevec.functions.paths import is_video
from framevec.operators.attempts import run_report
from framevec.plans import maintenance
from framevec.plans.config import JobConfig, Phase
from framevec.plans.downloads import download_feature, preview_feature
from framevec.plans.ledger import RUN_EVENTS
from framevec.plans.pending import MODES
from framevec.plans.phases import purge_job, register_job_views, run_job
from framevec.session import build_session
from framevec.sinks.database import Database
from framevec.sinks.export import diff_store, repair_store
from framevec.streaming.writers import watch_job


def _load_job_config(path: Path) -> JobConfig:
    if not path.is_file():
        raise ConfigError(f"there is no job file at {path}")
    return JobConfig.from_text(path.read_text(encoding="utf-8"))


def _build_encoder_catalog(
    spark: SparkSession, arguments: argparse.Namespace
) -> EncoderCatalog:
    encoders = EncoderCatalog(
        arguments.checkpoints and spark.read.parquet(arguments.checkpoints)
    )
    for name, target in arguments.encoder:
        encoders.register(name, pkgutil.resolve_name(target))
    return encoders


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    config = _load_job_config(arguments.config_path)
    config = replace(config, input_path=arguments.videos or config.input_path)
    encoders = _build_encoder_catalog(spark, arguments)
    videos = arguments.videos and spark.read.parquet(arguments.videos).where(
        is_video("video_path")
    )
    runs = run_job(
        spark,
        config,
        arguments.warehouse,
        encoders=encoders,
        videos=videos,
        mode=arguments.mode,
    )
    for run in runs:
        outcomes = sorted(run.outcomes().groupBy("outcome").count().collect())
        summary = ", ".join(f"{count} {outcome}" for outcome, count in outcomes)
        print(f"phase {run.phase}: {summary or 'nothing to do'}")
    print(f"all {len(runs)} phases finished")


def _await_streaming_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    config = _load_job_config(arguments.config_path)
    encoders = _build_encoder_catalog(spark, arguments)
    query = watch_job(
        spark, config, arguments.warehouse, encoders=encoders, every=arguments.every
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _purge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    config = _load_job_config(arguments.config_path)
    encoders = _build_encoder_catalog(spark, arguments)
    for phase, count in enumerate(
        purge_job(spark, config, arguments.warehouse, encoders)
    ):
        print(f"phase {phase}: {count} videos purged")


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    register_job_views(
        spark,
        _load_job_config(arguments.config_path),
        _build_encoder_catalog(spark, arguments),
    )
    result = spark.sql(arguments.statement)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _preview(spark: SparkSession, arguments: argparse.Namespace) -> None:
    name = FEATURES[arguments.feature].collection_name
    df = Database(spark, arguments.database).read(name)
    maintenance.preview({name: df}, arguments.feature).show(truncate=60)


def _get_export_phase(arguments: argparse.Namespace) -> Phase:
    phases = _load_job_config(arguments.config_path).phases
    phase = next(
        (p for p in phases if p.export and arguments.feature in p.features), None
    )
    if phase is None:
        raise ConfigError(f"no phase sends {arguments.feature!r} to an external store")
    return phase


def _preview_store(_spark: SparkSession, arguments: argparse.Namespace) -> None:
    phase = _get_export_phase(arguments)
    for row in preview_feature(phase.export, phase.collections, arguments.feature):
        print(reprlib.Repr(maxdict=len(row), maxstring=200).repr(row))


def _download(spark: SparkSession, arguments: argparse.Namespace) -> None:
    phase = _get_export_phase(arguments)
    database = Database(spark, arguments.database)
    df = download_feature(database, phase.export, phase.collections, arguments.feature)
    print(f"the local collection holds {df.count()} rows")


def _repair_store(spark: SparkSession, arguments: argparse.Namespace) -> None:
    phase = _get_export_phase(arguments)
    database = Database(spark, arguments.database)
    collection = FEATURES[arguments.feature].find_collection(phase.collections)
    if arguments.dry_run:
        counts = diff_store(database, collection, phase.export).groupBy("fault").count()
    else:
        counts = (
            repair_store(database, collection, phase.export)
            .groupBy("action")
            .sum("n_rows")
        )
    summaries = (f"{count} rows {state}" for state, count in sorted(counts.collect()))
    print(", ".join(summaries) or "the store is intact")


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = run_report(Database(spark, arguments.database).read(RUN_EVENTS.name))
    sorted_report = report.orderBy(["run_id", "phase"], ascending=[False, True])
    sorted_report.show(arguments.last, truncate=False)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    maintenance.compact(
        Database(spark, arguments.database), FEATURES[arguments.feature]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="framevec", description="Turn videos into embeddings."
    )
    parser.add_argument(
        "--master", help="such as local[24]; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action, description: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=description, description=description)
        command.set_defaults(action=action)
        return command

    run = add_command("run", _run, "run all phases of a job file")
    follow = add_command(
        "follow",
        _await_streaming_query,
        "keep running all phases on the videos that land",
    )
    purge = add_command(
        "purge", _purge, "delete the rows of videos that have left the folder"
    )
    sql = add_command(
        "sql", _sql, "query the features of a job's folder without storing them"
    )
    store = add_command(
        "preview-store", _preview_store, "show rows of a job's external store"
    )
    download = add_command(
        "download", _download, "copy a feature from a job's external store"
    )
    repair = add_command(
        "repair-store", _repair_store, "check and mend a job's external store"
    )
    for command in (run, follow, purge, sql, store, download, repair):
        command.add_argument("--config-path", "--config_path", type=Path, required=True)
    for command in (run, follow, purge):
        command.add_argument(
            "--warehouse", required=True, help="shared folder for the databases"
        )
    run.add_argument(
        "--mode",
        choices=MODES,
        default="resume",
        help="which videos to encode; by default the unfinished ones",
    )
    run.add_argument(
        "--videos",
        metavar="PARQUET",
        help="table of files to take instead of the folder",
    )
    follow.add_argument(
        "--every", default="1 minute", help="how often to look at the folder"
    )
    sql.add_argument(
        "statement", help="SQL on the view samples and on one view per feature"
    )
    sql.add_argument(
        "--output", metavar="PARQUET", help="write all rows to this new folder"
    )
    repair.add_argument(
        "--dry-run", action="store_true", help="only count the rows that differ"
    )
    for command in (run, follow, purge, sql):
        command.add_argument(
            "--checkpoints", metavar="PARQUET", help="table of linear encoders"
        )
        command.add_argument(
            "--encoder",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "MODULE:OBJECT"),
            help="make an encoder or encoder factory of your own available under a model name",
        )
    preview = add_command(
        "preview", _preview, "show the first rows of a feature's collection"
    )
    report = add_command("report", _report, "show how the latest runs went")
    compact = add_command(
        "compact", _compact, "drop the rows that reruns have replaced"
    )
    for command in (preview, report, compact, download, repair):
        command.add_argument(
            "database", help="the folder of one database in the warehouse"
        )
    for command in (preview, store, compact, download, repair):
        command.add_argument("feature", choices=FEATURES)
    report.add_argument(
        "--last", type=int, default=20, help="how many runs and phases to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 on a setup error, or 2 if upfront validation fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("framevec").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        arguments.action(spark, arguments)
    except (ConfigError, SetupError) as error:
        print(f"framevec: {error}", file=sys.stderr)
        return 2 if isinstance(error, ConfigError) else 1
    return 0
