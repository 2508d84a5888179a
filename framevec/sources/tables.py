"""Schemas and readers for the Parquet tables of a video archive.

Each table is stored in the data folder as ``<name>.parquet``, either a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framevec.errors import ConfigError
from framevec.files import escape_glob
from framevec.functions.paths import is_video
from framevec.session import get_stream_batch_bytes

TABLE_COLUMNS = {
    # Contents of the input folder, one row per file.
    "video_files": "video_path STRING, size_bytes BIGINT, modified_at TIMESTAMP, file_bytes BINARY",
    # Requests to load a clip from a file or recording.
    "load_requests": """
        request_id BIGINT, video_path STRING, start_time DOUBLE, end_time DOUBLE, fps DOUBLE,
        max_frames INT, short_side INT, size_divisible INT, precise_time BOOLEAN,
        temporal_factor INT""",
    # Decoded frames of camera recordings and still images.
    "source_frames": """
        video_path STRING, frame_no BIGINT, ts DOUBLE, shown_for DOUBLE, height INT, width INT,
        pixels BINARY""",
    # Encoder output queued for the writers.
    "feature_messages": """
        message_id BIGINT, queued_at TIMESTAMP, video_path STRING, feature_name STRING,
        feature_value STRUCT<
            frame_id: INT, grid_rows: INT, grid_cols: INT, embeddings: ARRAY<ARRAY<FLOAT>>,
            frame_embeddings: ARRAY<ARRAY<FLOAT>>, hidden_states: ARRAY<ARRAY<ARRAY<FLOAT>>>>""",
    # JSON records submitted for insertion into a collection.
    "insert_records": "record_id BIGINT, collection_name STRING, record_json STRING",
    # The existing patch collection.
    "stored_patches": """
        id BIGINT, video_path STRING, frame_id SMALLINT, row_idx SMALLINT, col_idx SMALLINT,
        embeddings ARRAY<FLOAT>""",
    # The existing pooled collection.
    "stored_frames": """
        id BIGINT, video_path STRING, frame_id SMALLINT, frame_embeddings ARRAY<FLOAT>""",
    # Ingestion run log, one row per event.
    "run_events": """
        event_id BIGINT, run_id STRING, phase INT, logged_at TIMESTAMP, device STRING,
        event_kind STRING, video_path STRING, n_items INT, detail STRING""",
    # Manually assigned category labels.
    "video_labels": "video_path STRING, category STRING, held_out BOOLEAN",
    # Checkpoints of linear encoders.
    "encoders": """
        model_name STRING, model_kind STRING, dim INT, weights ARRAY<ARRAY<FLOAT>>,
        bias ARRAY<FLOAT>""",
    # Job configuration files.
    "job_configs": "config_name STRING, config_text STRING",
    # Saved searches, by query vector or query image.
    "search_requests": """
        search_id BIGINT, query_vector ARRAY<FLOAT>, path_prefix STRING, height INT, width INT,
        pixels BINARY""",
}


def table_path(data_dir: str, name: str) -> str:
    if name not in TABLE_COLUMNS:
        raise ConfigError(f"unknown table {name!r}")
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = escape_glob(table_path(data_dir, name))
    return spark.read.schema(TABLE_COLUMNS[name]).parquet(path)


def read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``video_files`` whose paths have a video suffix."""
    return read_table(spark, data_dir, "video_files").where(is_video("video_path"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` of input per micro-batch."""
    # A streaming source path must be a folder or a glob, so use a glob matching only this table.
    path = escape_glob(table_path(data_dir, name)).removesuffix("parquet") + "{parquet}"
    max_bytes = batch_bytes or get_stream_batch_bytes(spark)
    reader = spark.readStream.schema(TABLE_COLUMNS[name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    return reader.parquet(path)
