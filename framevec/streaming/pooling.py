"""Streaming jobs that maintain one pooled vector per frame or per second.

Frames and vectors are too large for a state store, so these jobs read their state from the
database tables instead, looking up only the keys affected by each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framevec.encoders import Encoder
from framevec.features import PATCHES, POOLED
from framevec.functions.geometry import is_valid_frame
from framevec.functions.pictures import CELL_SIDE
from framevec.operators.encode import encode_frames
from framevec.operators.pooling import pool_patches
from framevec.operators.versions import get_current_rows, latest_per_key
from framevec.plans.frame_tables import UNENCODABLE_FRAMES, append_with_failures
from framevec.schema import Table
from framevec.sinks.database import ROUTE_COLUMN, Database, Transaction
from framevec.sources.tables import TABLE_COLUMNS
from framevec.streaming.runner import run_stream

ARRIVED_PATCHES = Table(
    "arrived_patches", TABLE_COLUMNS["stored_patches"], by_video=True
)
FRAME_MEANS = Table(
    "frame_means",
    """video_path STRING, frame_id SMALLINT, n_patches BIGINT, last_id BIGINT,
    frame_embeddings ARRAY<FLOAT>""",
    by_video=True,
)
LIVE_VECTORS = Table(
    "live_vectors",
    "video_path STRING, slot BIGINT, ts DOUBLE, frame_no BIGINT, frame_embeddings ARRAY<FLOAT>",
    by_video=True,
)

_SLOT_KEY = ["video_path", "slot"]
_FRAME_ORDER = ["ts", "frame_no"]


def pool_arriving_patches(
    patches: DataFrame, database: Database, dim: int, every: str | None = None
) -> StreamingQuery:
    """Maintain each frame's mean patch vector, handling out-of-order patches and reruns.

    Each mean is recomputed from the frame's current patches, so numerical error does not accumulate
    across batches. Superseded patches are deleted.
    """
    database.create(ARRIVED_PATCHES, FRAME_MEANS)

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        existing_paths = transaction.paths(ARRIVED_PATCHES.name)
        rows = transaction.append(ARRIVED_PATCHES, batch).drop(ROUTE_COLUMN)
        if existing_paths:
            affected_keys = transaction.lookup(rows.select(POOLED.place).distinct())
            rows = transaction.read_matching(ARRIVED_PATCHES.name, affected_keys)
        current = get_current_rows(rows, PATCHES.place)
        means = pool_patches(current, dim, last_id=F.max("id"))
        transaction.upsert(FRAME_MEANS, means, POOLED.place)
        superseded = rows.select("video_path", "id").join(
            current.hint("merge"), "id", "left_anti"
        )
        transaction.delete(ARRIVED_PATCHES.name, superseded, among=existing_paths)

    return run_stream(patches, database, "pool-patches", apply_batch, every=every)


def _filter_newer_frames(transaction: Transaction, frames: DataFrame) -> DataFrame:
    """Keep frames whose slot is empty or stores an older frame. Expects one frame per slot key."""
    sort_key = F.struct(*_FRAME_ORDER)
    slot_keys = transaction.lookup(frames.select(_SLOT_KEY))
    candidates = transaction.read_near(LIVE_VECTORS.name, slot_keys)
    stored_frames = slot_keys.prefilter(
        candidates.select(*_SLOT_KEY, sort_key.alias("stored"))
    )
    is_newer = F.col("stored").isNull() | (sort_key > F.col("stored"))
    return frames.join(stored_frames, _SLOT_KEY, "left").where(is_newer).drop("stored")


def embed_live_frames(
    frames: DataFrame,
    database: Database,
    encoder: Encoder,
    min_side: int = CELL_SIDE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the pooled vector of the latest frame per recording and one-second slot.

    Only valid, timestamped frames with height and width of at least ``min_side`` are considered. A
    frame is encoded only if it is the latest for its slot in both the batch and the table.
    """
    encoder.check_features([POOLED.name])
    database.create(LIVE_VECTORS, UNENCODABLE_FRAMES)
    valid_frames = frames.where(is_valid_frame()).where(
        F.least("height", "width") >= min_side
    )

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        existing_paths = transaction.paths(LIVE_VECTORS.name)
        latest_frames = latest_per_key(batch, _SLOT_KEY, _FRAME_ORDER)
        if existing_paths:
            latest_frames = _filter_newer_frames(transaction, latest_frames)
        encoded = encode_frames(latest_frames, encoder, [POOLED.name]).select(
            "*", F.get("vectors", 0).alias("frame_embeddings"), "note.reason"
        )
        written = append_with_failures(
            transaction, LIVE_VECTORS, UNENCODABLE_FRAMES, encoded
        )
        updated_keys = written.where(F.col(ROUTE_COLUMN) == LIVE_VECTORS.name).select(
            _SLOT_KEY
        )
        transaction.delete(LIVE_VECTORS.name, updated_keys, among=existing_paths)

    bucketed = (
        valid_frames.where("ts IS NOT NULL")
        .withColumn("slot", F.floor("ts"))
        .drop("shown_for")
    )
    return run_stream(bucketed, database, "embed-live-frames", apply_batch, every=every)
