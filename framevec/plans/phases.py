"""Run a job's phases in order over the same videos, each with its own model, features and store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.encoders import EncoderCatalog
from framevec.errors import SetupError
from framevec.features import FEATURES
from framevec.plans.config import JobConfig, database_path
from framevec.plans.ingest import Ingestion, IngestRun
from framevec.plans.ledger import ENCODER_FAILED, new_run_id
from framevec.plans.removals import find_missing_videos
from framevec.plans.resources import encoder_profile
from framevec.sinks.database import Database
from framevec.sources.folder import normalize_location, list_files, scan_videos
from framevec.sources.video_tables import build_feature_table, build_sample_table

log = logging.getLogger(__name__)


def run_job(
    spark: SparkSession,
    config: JobConfig,
    warehouse: str,
    *,
    encoders: EncoderCatalog | None = None,
    videos: DataFrame | None = None,
    mode: str = "append",
) -> list[IngestRun]:
    """Run all phases and return one result per phase, raising on failure.

    All phases are validated up front, and each is committed before the next starts. The input
    folder is listed once, unless ``videos`` is provided. Features are always written to the phase's
    database under ``warehouse``, then exported wave by wave to an external store if one is
    configured. If a phase's encoder fails on every video, the error is raised only after all phases
    have run: a rerun may contain just a few permanently failing videos, which must not block later
    phases.
    """
    ingestions, run_id = plan_job(spark, config, warehouse, encoders, mode)
    if videos is None:
        videos = scan_videos(
            spark, config.input_path, skip_unreadable=config.skip_unreadable
        )
    create_targets(config, ingestions)
    runs = []
    for phase, ingestion in zip(config.phases, ingestions):
        log.info(
            "phase %d: %s into %s",
            ingestion.phase,
            phase.model_name,
            ingestion.database.path,
        )
        runs.append(ingestion.run(videos, mode, run_id))
    for phase, run in zip(config.phases, runs):
        if run.encoder_failed:
            reason = run.outcomes().where(ENCODER_FAILED).first().reason
            raise SetupError(
                f"model {phase.model_name!r} failed on every video: {reason}"
            )
    return runs


def purge_job(
    spark: SparkSession,
    config: JobConfig,
    warehouse: str,
    encoders: EncoderCatalog | None = None,
) -> list[int]:
    """Delete rows for files missing from the input folder and return the file count per phase.

    This covers every row whose path has no matching file, regardless of which job wrote it. Deletes
    are propagated to mirrors. Nothing is deleted if a phase last ran on a different folder, if part
    of the folder is unreadable, or if any phase would lose more than ``removals.max_share`` of its
    videos.
    """
    ingestions, _ = plan_job(spark, config, warehouse, encoders, "resume")
    files = list_files(spark, config.input_path)
    missing_by_phase = [
        find_missing_videos(
            ingestion.database.snapshot(),
            ingestion.collection_names,
            files,
            config.removals,
        )
        for ingestion in ingestions
    ]
    counts = [videos.count() for videos in missing_by_phase]
    for ingestion, videos, count in zip(ingestions, missing_by_phase, counts):
        if count:
            ingestion.purge(videos)
        else:
            ingestion.pass_on()
    return counts


def plan_job(
    spark: SparkSession,
    config: JobConfig,
    warehouse: str,
    encoders: EncoderCatalog | None,
    mode: str,
) -> tuple[list[Ingestion], str | None]:
    """Return one ingestion per phase, validated against previous runs, and the next run ID."""
    encoders = encoders or EncoderCatalog()
    ingestions = [
        Ingestion(
            Database(spark, database_path(warehouse, phase.db_name), phase.n_buckets),
            phase.encoder(encoders),
            phase.features,
            phase.collections,
            phase=phase_index,
            decoder=config.decoder,
            sampling=config.sampling,
            wave_bytes=config.wave_bytes,
            export=phase.export,
            origin={
                "input": normalize_location(config.input_path),
                "model": phase.model,
            },
            retries=config.retries,
            removals=config.removals,
            cell_budget=phase.cell_budget,
            profile=encoder_profile(spark, config.tasks_per_gpu),
        )
        for phase_index, phase in enumerate(config.phases)
    ]
    run_id = max(
        (new_run_id(ingestion.database.snapshot()) for ingestion in ingestions),
        default=None,
    )
    for ingestion in ingestions:
        ingestion.recipe_for(mode, run_id)
    return ingestions, run_id


def create_targets(config: JobConfig, ingestions: Sequence[Ingestion]) -> None:
    """Create each phase's target collections and tables in its database and external store."""
    for phase, ingestion in zip(config.phases, ingestions):
        ingestion.database.create(*phase.collections)
        ingestion.create_tables()
        if phase.export:
            phase.export.ensure(*phase.collections)


def register_job_views(
    spark: SparkSession, config: JobConfig, encoders: EncoderCatalog | None = None
) -> None:
    """Register temporary views over a job's input folder without ingesting it.

    The folder is listed once, at call time. Each feature gets a view of the same name, computed
    with the encoder of the first phase that lists it. The ``samples`` view contains no vectors.
    See :func:`framevec.sources.video_tables.build_feature_table`.
    """
    encoders, decode_args = encoders or EncoderCatalog(), (
        config.decoder,
        config.sampling,
    )
    feature_encoders = {
        feature: phase.encoder(encoders)
        for phase in config.phases[::-1]
        for feature in phase.features
    }
    videos = scan_videos(
        spark, config.input_path, skip_unreadable=config.skip_unreadable
    )
    build_sample_table(videos, *decode_args).createOrReplaceTempView("samples")
    for feature, encoder in feature_encoders.items():
        build_feature_table(
            videos, encoder, feature, *decode_args
        ).createOrReplaceTempView(feature)


def summarize_stored_videos(runs: list[IngestRun]) -> DataFrame:
    """Return the frame count, row count and checksum for each phase, collection and video."""
    vector_columns = {
        feature.collection_name: feature.vector_column for feature in FEATURES.values()
    }
    collection_dfs = [
        run.rows(name).select(
            F.lit(run.phase).alias("phase"),
            F.lit(run.database.path.rpartition("/")[2]).alias("db_name"),
            F.lit(name).alias("collection"),
            "video_path",
            "frame_id",
            F.expr(
                f"aggregate({vector_columns[name]}, 0D, (sum, it) -> sum + abs(it)) AS abs_sum"
            ),
        )
        for run in runs
        for name in run.keys
    ]
    return (
        reduce(DataFrame.union, collection_dfs)
        .groupBy("phase", "db_name", "collection", "video_path")
        .agg(
            F.count_distinct("frame_id").alias("n_frames"),
            F.count("*").alias("n_rows"),
            F.sum("abs_sum").alias("abs_sum"),
        )
    )
