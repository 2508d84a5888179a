"""Validate and explode the messages that encoders queue for the writers.

A message has ``message_id``, ``queued_at``, ``video_path``, ``feature_name`` and ``feature_value``.
A patch message holds one frame's grid, a pooled message holds one vector per frame of a video, and
a token message holds all tokens of all frames. Each message is stored in full or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.features import PATCHES, POOLED, TOKENS, Feature
from framevec.functions.vectors import are_valid_vectors
from framevec.operators.versions import drop_copies
from framevec.schema import Collection

WRITTEN = "written"

_VECTOR_FIELD_BY_FEATURE = {
    PATCHES: "embeddings",
    POOLED: "frame_embeddings",
    TOKENS: "hidden_states",
}


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by ``message_id``."""
    return drop_copies(messages, ["message_id"])


def filter_by_feature(messages: DataFrame, feature: Feature) -> DataFrame:
    return messages.where(F.col("feature_name") == feature.name)


def _feature_value_column(feature: Feature) -> Column:
    return F.col(f"feature_value.{_VECTOR_FIELD_BY_FEATURE[feature]}")


def _flatten_vectors(feature: Feature) -> Column:
    """Return all vectors of a message as a single array."""
    return (
        F.flatten(_feature_value_column(feature))
        if feature == TOKENS
        else _feature_value_column(feature)
    )


def _validation_status(feature: Feature, collection: Collection) -> Column:
    fields = collection.fields
    payload = _feature_value_column(feature)
    length = F.array_size(payload)
    frame_limit = fields["frame_id"].integer_limit
    is_frame_valid = length <= frame_limit
    is_grid_valid = F.lit(True)
    if feature == PATCHES:
        rows = F.col("feature_value.grid_rows")
        cols = F.col("feature_value.grid_cols")
        is_frame_valid = F.col("feature_value.frame_id").between(0, frame_limit - 1)
        is_grid_valid = (
            rows.between(1, fields["row_idx"].integer_limit - 1)
            & cols.between(1, fields["col_idx"].integer_limit - 1)
            & (rows.cast("bigint") * cols == length)
        )
    elif feature == TOKENS:
        n_tokens = F.array_size(F.get(payload, 0))
        is_grid_valid = F.forall(payload, lambda frame: F.array_size(frame) == n_tokens)
    return (
        F.when(~fields["video_path"].admits(F.col("video_path")), "bad_path")
        .when(payload.isNull(), "no_value")
        .when(~is_frame_valid.eqNullSafe(True), "bad_frame")
        .when(~is_grid_valid.eqNullSafe(True), "bad_grid")
        .when(
            ~are_valid_vectors(_flatten_vectors(feature), feature.dim_in(collection)),
            "bad_vector",
        )
        .otherwise(WRITTEN)
    )


def _get_writable_collections(
    collections: Sequence[Collection],
) -> dict[Feature, Collection]:
    """Map each feature that messages support to its collection, if it is in ``collections``."""
    by_name = {collection.name: collection for collection in collections}
    return {
        feature: by_name[feature.collection_name]
        for feature in _VECTOR_FIELD_BY_FEATURE
        if feature.collection_name in by_name
    }


def _case_by_feature(values: dict[Feature, Column]) -> Column:
    """Select the value for each message's feature, or null if the feature is not in ``values``."""
    name = F.col("feature_name")
    return F.coalesce(
        *(F.when(name == feature.name, value) for feature, value in values.items()),
        F.lit(None),
    )


def _row_length(feature: Feature) -> Column:
    """Return the number of consecutive vectors that make up one grid row or one frame."""
    if feature == PATCHES:
        return F.col("feature_value.grid_cols")
    if feature == TOKENS:
        return F.greatest(
            F.array_size(F.get(_feature_value_column(feature), 0)), F.lit(1)
        )
    return F.lit(1)


def validate_messages(
    messages: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Validate messages against the declared ``collections`` and unpack the valid ones.

    ``status`` is ``written`` or the first failed check: undeclared, bad_path, no_value, bad_frame,
    bad_grid or bad_vector. Rejected messages keep their ``feature_value``. Valid messages replace
    it with a flat ``vectors`` array, its ``row_length`` and, for patch messages, ``message_frame``.
    """
    writable = _get_writable_collections(collections)
    status = _case_by_feature(
        {
            feature: _validation_status(feature, collection)
            for feature, collection in writable.items()
        }
    )
    is_written = F.col("status") == WRITTEN
    unpacked_columns = {
        "vectors": {feature: _flatten_vectors(feature) for feature in writable},
        "row_length": {feature: _row_length(feature) for feature in writable},
        "message_frame": {PATCHES: F.col("feature_value.frame_id")},
    }
    return messages.withColumn(
        "status", F.coalesce(status, F.lit("undeclared"))
    ).withColumns(
        {
            name: F.when(is_written, _case_by_feature(values))
            for name, values in unpacked_columns.items()
        }
        | {"feature_value": F.when(~is_written, F.col("feature_value"))}
    )


def explode_messages(validated_df: DataFrame) -> DataFrame:
    """Explode ``vectors`` to one row each, adding ``position`` and every collection's columns."""
    exploded_df = validated_df.select(
        "*", F.posexplode("vectors").alias("position", "vector")
    ).drop("vectors")
    row_idx = F.expr("position div row_length")
    col_idx = F.expr("position % row_length")
    frame_id = F.coalesce("message_frame", row_idx)
    return exploded_df.withColumns(
        {
            "frame_id": frame_id,
            "row_idx": row_idx,
            "col_idx": col_idx,
            "patch_id": col_idx,
        }
        | {
            feature.vector_column: F.col("vector")
            for feature in _VECTOR_FIELD_BY_FEATURE
        }
    )


def extract_token_vectors(messages: DataFrame) -> DataFrame:
    """Return every non-null ``vector`` in the deduplicated token messages, without validation."""
    tokens_df = filter_by_feature(messages, TOKENS).select(
        "message_id", _feature_value_column(TOKENS).alias("frames")
    )
    return (
        deduplicate_messages(tokens_df)
        .select("message_id", F.posexplode("frames").alias("frame_id", "tokens"))
        .select(
            "message_id", "frame_id", F.posexplode("tokens").alias("patch_id", "vector")
        )
        .where("vector IS NOT NULL")
    )
