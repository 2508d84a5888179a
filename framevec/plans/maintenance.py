"""Jobs that read, repair and tidy stored collections. Each change is one atomic commit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED, Feature, feature_named
from framevec.operators.attempts import finished_videos
from framevec.operators.pooling import merge_blocks, pool_patches
from framevec.operators.scenes import MIN_SIMILARITY, find_scenes
from framevec.operators.skew import Lookup
from framevec.operators.versions import current_rows
from framevec.plans.removals import purge_videos
from framevec.schema import INTEGER_BITS, STORED_TYPES, Collection, Field
from framevec.sinks.database import Database

PREVIEW_ROWS = 10
FRAMES_PER_CLUSTER = 64
SCENE_COLLECTION = "video_scene_collection"


def preview(
    collections: Mapping[str, DataFrame], feature_name: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """The oldest rows of a feature's collection. A feature without a collection is refused."""
    feature = feature_named(feature_name)
    if feature.collection_name not in collections:
        raise ConfigError(f"{feature.collection_name!r} is not declared")
    rows = collections[feature.collection_name]
    key = next(
        (column.name for column in rows.schema if column.metadata.get("is_primary")),
        "id",
    )
    # The keys are read alone first, so that the scan for the vectors can skip nearly all files.
    last = max(
        (row[0] for row in rows.select(key).orderBy(key).take(limit)), default=None
    )
    name = F.lit(feature.name).alias("feature_name")
    vector = rows[feature.vector_column]
    oldest = rows.where(rows[key] <= last).orderBy(key).limit(limit)
    return oldest.select(name, key, *feature.place, vector.alias("vector"))


def finished_rows(
    rows: DataFrame, feature: Feature, events: DataFrame, phase: int
) -> DataFrame:
    """A collection as consumers should see it: the current rows of videos that were finished."""
    finished = finished_videos(events, phase).join(rows, "left_semi")
    return current_rows(finished.select(rows.columns), feature.place)


def compact(database: Database, feature: Feature) -> DataFrame:
    """Rewrite a collection with only its current rows, which keep their ids.

    Neighbouring frames of a video end up in the same file, which is what keeps later replacements
    of that video cheap. Returns the key and ``n_dropped`` of the rows that had older ones.
    """
    name = feature.collection_name
    with database.transaction() as transaction:
        before = transaction.read(name)
        key = transaction.collection(name).auto_key
        clustered = (
            current_rows(before, feature.place, key)
            .withColumn("_cluster", F.expr(f"frame_id div {FRAMES_PER_CLUSTER}"))
            .hint("rebalance", "video_path", "_cluster")
            .sortWithinPartitions(feature.place)
        )
        transaction.overwrite(name, clustered)
    places = before.groupBy(feature.place)
    dropped = places.agg(F.max(key).alias(key), (F.count("*") - 1).alias("n_dropped"))
    return dropped.where("n_dropped > 0").select(key, "n_dropped")


def purge_removed(
    database: Database, collections: Sequence[str], files: DataFrame
) -> None:
    """Delete from all ``collections`` the rows of paths that are no longer among ``files``."""
    with database.transaction() as transaction:
        for name in collections:
            stored = transaction.read(name).select("video_path").distinct()
            purge_videos(
                transaction, [name], stored.join(files, "video_path", "left_anti")
            )


def backfill_pooled(database: Database, patches: DataFrame) -> int:
    """Pool stored patches for the frames that lack a pooled row, without decoding any video.

    Returns a number that the new rows' ids start at or after, and that no old id reaches.
    """
    with database.transaction() as transaction:
        collection = transaction.collection(POOLED.collection_name)
        first_id = transaction.next_key(collection)
        pooled = transaction.read(collection.name)
        frames = patches.select(*POOLED.place, F.lit(False).alias("is_pooled")).union(
            pooled.select(*POOLED.place, F.lit(True))
        )
        lacking = frames.groupBy(POOLED.place).agg(
            F.bool_or("is_pooled").alias("is_pooled")
        )
        wanted = Lookup(lacking.where("NOT is_pooled").drop("is_pooled")).join(
            patches, "left_semi"
        )
        means = pool_patches(
            current_rows(wanted, PATCHES.place), POOLED.dim_in(collection)
        )
        transaction.append(collection, means)
    return first_id


def store_merged_blocks(
    database: Database, patches: DataFrame, dim: int, size: int = 2
) -> DataFrame:
    """Write a new, smaller collection with the mean of each block of patches, and return it."""
    standard = PATCHES.collection(dim).fields
    counts = [Field(name, "INT32") for name in ("block_row", "block_col", "n_patches")]
    collection = Collection(
        f"patch_blocks_{size}x{size}_collection",
        [standard["video_path"], standard["frame_id"], *counts, standard["embeddings"]],
    )
    merged = merge_blocks(current_rows(patches, PATCHES.place), dim, size)
    return _store_derived(database, collection, merged)


def store_scenes(
    database: Database,
    frames: DataFrame,
    dim: int,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Write a new collection with one vector per scene of the pooled ``frames``, and return it."""
    frame_type = dict(frames.dtypes)["frame_id"]
    frame_dtype = next(it for it in INTEGER_BITS if STORED_TYPES[it] == frame_type)
    fields = [
        POOLED.collection(dim).fields["video_path"],
        Field("scene_no", "INT32"),
        Field("first_frame", frame_dtype),
        Field("last_frame", frame_dtype),
        Field("n_frames", "INT64"),
        Field("scene_embeddings", "FLOAT_VECTOR", dim=dim),
    ]
    scenes = find_scenes(current_rows(frames, POOLED.place), dim, min_similarity)
    return _store_derived(database, Collection(SCENE_COLLECTION, fields), scenes)


def _store_derived(
    database: Database, collection: Collection, rows: DataFrame
) -> DataFrame:
    with database.transaction() as transaction:
        transaction.create(collection)
        transaction.overwrite(collection.name, rows)
    return database.read(collection.name)
