"""Jobs that write a table of frames or their vectors, and record failures in the same pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.encoders import Encoder, PackingEncoder
from framevec.features import PATCHES, Feature
from framevec.operators.clips import build_model_inputs, load_clips
from framevec.operators.encode import (
    validate_cell_budget,
    encode_frames,
    explode_vectors,
)
from framevec.operators.packing import estimate_packing_tasks
from framevec.operators.pixels import FRAME_KEY, deduplicate_frames
from framevec.operators.skew import spread
from framevec.schema import Table
from framevec.sinks.database import ROUTE_COLUMN, Database, Transaction
from framevec.sources.decode import (
    SamplingConfig,
    decode_videos,
    nominal_timestamp,
    explode_repeats,
)
from framevec.sources.decoders import Decoder
from framevec.sources.probe import has_file_bytes

_IMAGE_COLUMNS_DDL = "ts DOUBLE, height INT, width INT, pixels BINARY"

DECODED_FRAMES = Table(
    "decoded_frames",
    f"video_path STRING, frame_id INT, source_ts DOUBLE, {_IMAGE_COLUMNS_DDL}",
)
CLIP_FRAMES = Table(
    "clip_frames", f"request_id BIGINT, frame_id INT, {_IMAGE_COLUMNS_DDL}"
)
MODEL_INPUTS = Table(
    "model_inputs",
    """request_id BIGINT, frame_id INT, source_ts DOUBLE, is_padding BOOLEAN, height INT, width INT,
    embeddings ARRAY<ARRAY<FLOAT>>""",
)
PACKED_GRIDS = Table(
    "packed_grids",
    """video_path STRING, frame_no BIGINT, pass_id STRING, cell_offset INT, grid_rows INT,
    grid_cols INT, embeddings ARRAY<ARRAY<FLOAT>>""",
)
UNDECODABLE_VIDEOS = Table(
    "undecodable_videos", "video_path STRING, stage STRING, reason STRING"
)
REJECTED_REQUESTS = Table("refused_requests", "request_id BIGINT, reason STRING")
UNENCODABLE_FRAMES = Table(
    "unencodable_frames", "video_path STRING, frame_no BIGINT, reason STRING"
)


def append_with_failures(
    transaction: Transaction, table: Table, failure_table: Table, rows: DataFrame
) -> DataFrame:
    """Append rows with a non-null ``reason`` to ``failure_table`` and the rest to ``table``."""
    route = F.when(F.col("reason").isNull(), table.name).otherwise(failure_table.name)
    return transaction.append_routed(
        [table, failure_table], rows.withColumn(ROUTE_COLUMN, route)
    )


def _store_all_or_nothing(
    database: Database,
    table: Table,
    failure_table: Table,
    rows: DataFrame,
    group_key: str | None = None,
) -> DataFrame:
    """Commit rows and failures, discarding the new rows of any ``group_key`` value that failed."""
    with database.transaction() as transaction:
        transaction.create(table)
        n_existing_paths = len(transaction.paths(table.name))
        written = append_with_failures(transaction, table, failure_table, rows)
        if group_key:
            failed_keys = written.where(
                F.col(ROUTE_COLUMN) == failure_table.name
            ).select(group_key)
            transaction.delete(
                table.name,
                failed_keys,
                transaction.paths(table.name)[n_existing_paths:],
            )
    return database.read(table.name)


def store_frames(
    database: Database,
    videos: DataFrame,
    sampling: SamplingConfig = SamplingConfig(fps=None),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Decode videos into a table of timestamped frames with channels-first pixels, and return it."""
    rows = (
        explode_repeats(decode_videos(videos, decoder, sampling, planar=True))
        .where("note IS NULL OR note.reason IS NOT NULL")
        .select("*", nominal_timestamp().alias("ts"), "note.stage", "note.reason")
    )
    # Inline bytes are fully validated before any frame is emitted; only files can fail partway.
    group_key = None if has_file_bytes(videos) else "video_path"
    return _store_all_or_nothing(
        database, DECODED_FRAMES, UNDECODABLE_VIDEOS, rows, group_key
    )


def store_clips(
    database: Database,
    requests: DataFrame,
    files: DataFrame,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Load the requested clips into a table of frames, and return it."""
    group_key = None if has_file_bytes(files) else "request_id"
    rows = load_clips(requests, files, decoder)
    return _store_all_or_nothing(
        database, CLIP_FRAMES, REJECTED_REQUESTS, rows, group_key
    )


def store_model_inputs(
    database: Database,
    requests: DataFrame,
    files: DataFrame,
    encoder: Encoder,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Encode the requested clips into a table of model inputs, atomically per request."""
    rows = build_model_inputs(requests, files, encoder, decoder)
    return _store_all_or_nothing(
        database, MODEL_INPUTS, REJECTED_REQUESTS, rows, "request_id"
    )


def store_frame_features(
    database: Database, frames: DataFrame, encoder: Encoder, feature: Feature = PATCHES
) -> DataFrame:
    """Encode a table of frames or still images at native resolution, and return the vectors."""
    cell_columns_ddl = "".join(f"{field.name} INT, " for field in feature.cell_fields)
    table = Table(
        f"frame_{feature.name}",
        f"video_path STRING, frame_no BIGINT, {cell_columns_ddl}{feature.vector_column} ARRAY<FLOAT>",
    )
    unique_frames = deduplicate_frames(
        frames.select(*FRAME_KEY, "height", "width", "pixels")
    )
    rows = explode_vectors(
        encode_frames(spread(unique_frames, *FRAME_KEY), encoder, [feature.name])
    )
    rows = rows.select("*", F.col("vector").alias(feature.vector_column), "note.reason")
    return _store_all_or_nothing(database, table, UNENCODABLE_FRAMES, rows)


def store_packed_grids(
    database: Database, frames: DataFrame, encoder: PackingEncoder, cell_budget: int
) -> DataFrame:
    """Encode mixed-size frames in passes of up to ``cell_budget`` cells; return one row per frame."""
    validate_cell_budget(encoder, cell_budget)
    unique_frames = deduplicate_frames(
        frames.select(*FRAME_KEY, "height", "width", "pixels")
    )
    repartitioned = unique_frames.repartition(
        estimate_packing_tasks(unique_frames, encoder, cell_budget), *FRAME_KEY
    )
    rows = encode_frames(
        repartitioned, encoder, [PATCHES.name], whole=True, cell_budget=cell_budget
    )
    rows = rows.select("*", F.col("vectors").alias("embeddings"), "note.reason")
    return _store_all_or_nothing(database, PACKED_GRIDS, UNENCODABLE_FRAMES, rows)
