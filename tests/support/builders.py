"""Build synthetic videos, frames and tables for tests."""

from __future__ import annotations

import json
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np

from framevec.encoders.linear import LinearGridEncoder, LinearTokenEncoder
from framevec.sources.tables import TABLE_COLUMNS

BASE_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_pixels(seed: int, height: int = 4, width: int = 6) -> bytes:
    return (
        np.random.default_rng(seed)
        .integers(0, 256, height * width * 3, np.uint8)
        .tobytes()
    )


def vector(seed: int, dim: int = 32) -> list[float]:
    return np.random.default_rng(seed).normal(size=dim).astype(np.float32).tolist()


def make_container(header: dict | bytes, body: bytes = b"") -> bytes:
    header_bytes = header if isinstance(header, bytes) else json.dumps(header).encode()
    return b"RVID" + struct.pack("<I", len(header_bytes)) + header_bytes + body


def make_video_stream(height=4, width=6, start="0.000000") -> dict:
    return {
        "codec_type": "video",
        "width": width,
        "height": height,
        "start_time": start,
    }


def make_video(
    timestamps, duration: float, start: float = 0, height=4, width=6, seed=0, before=()
) -> bytes:
    """Build a video file with one random frame per timestamp.

    ``before`` lists the streams that precede the video stream in the header.
    """
    header = {
        "format": {"duration": f"{duration:.6f}"},
        "streams": [*before, make_video_stream(height, width, f"{start:.6f}")],
    }
    frames = (
        struct.pack("<d", timestamp) + make_pixels(seed * 1000 + i, height, width)
        for i, timestamp in enumerate(timestamps)
    )
    return make_container(header, b"".join(frames))


def make_file_rows(
    files: dict[str, bytes | None], modified_at: datetime = BASE_TIME
) -> list[dict]:
    return [
        dict(
            video_path=path,
            size_bytes=len(data or b""),
            modified_at=modified_at,
            file_bytes=data,
        )
        for path, data in files.items()
    ]


def write_files(root: Path, files: dict[str, bytes | None]) -> str:
    for path, data in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(data or b"")
    return str(root)


def table(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the schema of the named archive table; missing values are null."""
    return spark.createDataFrame(rows, TABLE_COLUMNS[name])


def _checkpoint(dim: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(dim)
    return rng.integers(-40, 40, (12, dim)) / 64, rng.integers(-16, 16, dim) / 64


def make_grid_encoder(dim: int = 8) -> LinearGridEncoder:
    return LinearGridEncoder(*_checkpoint(dim))


def make_token_encoder(dim: int = 8) -> LinearTokenEncoder:
    return LinearTokenEncoder(*_checkpoint(dim))
