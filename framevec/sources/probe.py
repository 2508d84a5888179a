"""Read duration, resolution and start time from video file headers.

Two input formats are supported. A table stores each file's content in ``file_bytes``, using the
uncompressed container format, and the header is extracted with Spark SQL. A folder manifest has a
``location`` instead, and a decoder fetches the header. The same expressions parse both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.batches import Batches, add_fields, iter_rows, chunk_results
from framevec.errors import BadVideoError
from framevec.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    as_integer,
    parse_number,
    get_json_field,
    parse_json_strict,
)
from framevec.operators.skew import spread
from framevec.schema import quoted
from framevec.session import settings
from framevec.sources.decoders import RAW_MAGIC, RAW_PREFIX_BYTES, AutoDecoder, Decoder

PROBED_COLUMNS = [
    "duration",
    "n_streams",
    "stream_index",
    "width",
    "height",
    "start_time",
]

_HEADER_RESULT_TYPE = pa.struct(
    {"_header": pa.binary(), "failed_stage": pa.string(), "failure": pa.string()}
)


def has_file_bytes(videos: DataFrame) -> bool:
    return "file_bytes" in videos.columns


def _extract_headers(videos: DataFrame) -> DataFrame:
    big_endian_bytes = (
        f"substr(file_bytes, {pos}, 1)"
        for pos in range(RAW_PREFIX_BYTES, len(RAW_MAGIC), -1)
    )
    length = f"try_cast(conv(hex({' || '.join(big_endian_bytes)}), 16, 10) AS INT)"
    return videos.selectExpr(
        "*",
        f"""CASE WHEN startswith(file_bytes, X'{RAW_MAGIC.hex()}')
                  AND length(file_bytes) - {RAW_PREFIX_BYTES} >= {length}
                 THEN substr(file_bytes, {RAW_PREFIX_BYTES + 1}, {length}) END AS _header""",
        "if(file_bytes IS NULL, 'read', NULL) AS failed_stage",
        "if(file_bytes IS NULL, 'the file cannot be read', NULL) AS failure",
    )


def _fetch_headers(decoder: Decoder, videos: Batches) -> Iterator[pa.StructArray]:
    def fetch_header(location: str) -> dict:
        try:
            return {"_header": decoder.header(location)}
        except BadVideoError as error:
            return {"failed_stage": error.stage, "failure": error.reason}

    for batch in videos:
        headers = (fetch_header(row["location"]) for row in iter_rows(batch))
        for chunk in chunk_results(
            headers, lambda result: len(result.get("_header") or b"")
        ):
            yield pa.array(chunk, _HEADER_RESULT_TYPE)


def probe(videos: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Add header metadata for each file's first video stream, without decoding any frames.

    Adds :data:`PROBED_COLUMNS`. If a file cannot be probed, these are all null, ``failed_stage``
    is ``read`` or ``probe``, and ``failure`` contains the error message.
    """
    if has_file_bytes(videos):
        headers = _extract_headers(videos)
    else:
        fetch = partial(_fetch_headers, decoder or AutoDecoder())
        headers = add_fields(
            spread(videos, "video_path"), ["location"], fetch, _HEADER_RESULT_TYPE
        )

    streams = "try_variant_get(_header, '$.streams', 'array<variant>')"
    codec_types = (
        f"transform({streams}, it -> try_variant_get(it, '$.codec_type', 'string'))"
    )
    validation_error = """CASE
        WHEN _header IS NULL THEN 'no container mark or no whole, readable header'
        WHEN duration IS NULL THEN 'the header has no duration'
        WHEN _stream IS NULL THEN 'the file has no video stream'
        WHEN start_time IS NULL THEN 'the video stream has no start time'
        WHEN (width > 0 AND height > 0) IS NOT TRUE THEN 'the video stream has no size' END"""
    with settings(videos.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        headers = headers.withColumn(
            "_header", parse_json_strict(F.try_validate_utf8("_header"))
        )
    video_stream_index = F.expr(f"int(array_position({codec_types}, 'video') - 1)")
    parsed = (
        headers.withColumn("stream_index", video_stream_index)
        .selectExpr(
            "*",
            f"get({streams}, stream_index) AS _stream",
            f"size({streams}) AS n_streams",
        )
        .withColumns(
            {
                "duration": parse_number(
                    get_json_field("_header", "$.format.duration")
                ),
                "width": as_integer(get_json_field("_stream", "$.width"), "int"),
                "height": as_integer(get_json_field("_stream", "$.height"), "int"),
                "start_time": parse_number(get_json_field("_stream", "$.start_time")),
            }
        )
        .withColumn("failure", F.expr(f"coalesce(failure, {validation_error})"))
    )
    return parsed.selectExpr(
        *map(quoted, videos.columns),
        *(f"if(failure IS NULL, {name}, NULL) AS {name}" for name in PROBED_COLUMNS),
        "if(failure IS NULL, NULL, coalesce(failed_stage, 'probe')) AS failed_stage",
        "failure",
    )
