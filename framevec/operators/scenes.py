"""Segment videos into scenes by the cosine similarity of consecutive frame vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.functions.vectors import dot_product, is_nonzero_vector
from framevec.operators.pooling import mean_vectors

MIN_SIMILARITY = 0.95


def detect_scenes(
    frames: DataFrame, dim: int, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per scene with its zero-based ``scene_no``, frame range and mean vector.

    ``frames`` must have one pooled row per frame. A new scene starts at each frame whose cosine
    similarity to the previous frame is below ``min_similarity``. Frames with an all-zero vector are
    dropped; neither dropped nor missing frames start a new scene.

    Vectors are shuffled once, by video. A 16-bit ``frame_id`` limits each window partition to
    32,768 rows, regardless of how many reruns have stored the video. Longer videos spill to disk.
    """
    if not -1 <= min_similarity <= 1:
        raise ConfigError(f"a cosine lies between -1 and 1, unlike {min_similarity}")
    vector = F.col("frame_embeddings")
    norm = F.col("norm")
    window = Window.partitionBy("video_path").orderBy("frame_id")
    similarity = dot_product(vector, F.lag(vector).over(window)) / (
        norm * F.lag(norm).over(window)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered_df = (
        frames.where(is_nonzero_vector(vector))
        .withColumn("norm", F.sqrt(dot_product(vector, vector)))
        .withColumn("is_cut", similarity < min_similarity)
        .withColumn(
            "scene_no", F.count_if("is_cut").over(cumulative_window).cast("int")
        )
    )
    key = ["video_path", "scene_no"]
    aggregates = dict(
        first_frame=F.min("frame_id"),
        last_frame=F.max("frame_id"),
        n_frames=F.count("*"),
    )
    scenes_df = mean_vectors(numbered_df, key, "frame_embeddings", dim, **aggregates)
    return scenes_df.select(*key, *aggregates, F.col("mean").alias("scene_embeddings"))
