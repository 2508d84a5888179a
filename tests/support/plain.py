"""Reference sampling, resizing and data type helpers, independent of the library under test."""

from __future__ import annotations

import json
import math
import re
import struct
from bisect import bisect_right
from collections import defaultdict
from fractions import Fraction
from functools import cache
from types import SimpleNamespace as Record

import numpy as np

PATCH_COLLECTION = "video_embedding_collection"
POOLED_COLLECTION = "video_embedding_pooling_collection"


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def drop_nulls(*values) -> list:
    return [value for value in values if value is not None]


def coalesce(value, fallback):
    return fallback if value is None else value


def mean(vectors) -> list[float]:
    return np.mean(np.array(vectors, np.float64), axis=0).astype(np.float32).tolist()


def cosine(left, right) -> float:
    def dot(a, b):
        return math.fsum(x * y for x, y in zip(a, b))

    return dot(left, right) / (
        math.sqrt(dot(left, left)) * math.sqrt(dot(right, right))
    )


def is_valid_vector(values, dim: int) -> bool:
    return (
        values is not None
        and len(values) == dim
        and all(value is not None and math.isfinite(value) for value in values)
    )


def top_folder(path: str) -> str:
    return path.split("/")[0] if "/" in path else ""


def is_valid_frame_key(path: str | None, frame_id: int = 0) -> bool:
    return path is not None and len(path.encode()) <= 512 and frame_id <= 32767


@cache
def narrow(value: float | None, precision: int, min_exponent: int, max_exponent: int):
    if value is None or value == 0 or not math.isfinite(value):
        return value
    step = Fraction(2) ** (max(math.frexp(value)[1] - 1, min_exponent) - precision + 1)
    result = float(round(Fraction(value) / step) * step)
    return (
        math.copysign(math.inf, value)
        if abs(result) >= 2.0 ** (max_exponent + 1)
        else result
    )


def as_float16(values) -> list:
    return [narrow(value, 11, -14, 15) for value in values]


def as_bfloat16(values) -> list:
    return [narrow(value, 8, -126, 127) for value in values]


def parse_video(data: bytes | None) -> Record | None:
    """Parse the header (None if invalid), with (timestamp, image) ``frames`` if decodable."""
    try:
        (header_length,) = struct.unpack("<I", data[4:8])
        header = json.loads(data[8 : 8 + header_length].decode())
        codec_types = [
            isinstance(s, dict) and s.get("codec_type") for s in header["streams"]
        ]
        stream = header["streams"][codec_types.index("video")]
        duration = float(header["format"]["duration"])
        start = float(stream["start_time"])
        height, width = stream["height"], stream["width"]
    except (TypeError, ValueError, KeyError, struct.error):
        return None
    has_valid_size = all(type(side) is int and side > 0 for side in (height, width))
    if data[:4] != b"RVID" or len(data) < 8 + header_length or not has_valid_size:
        return None
    if not math.isfinite(duration + start):
        return None
    body = data[8 + header_length :]
    frame_size = 8 + height * width * 3
    frames = None
    if len(body) % frame_size == 0:
        chunks = [
            body[offset : offset + frame_size]
            for offset in range(0, len(body), frame_size)
        ]
        timestamps = [struct.unpack("<d", chunk[:8])[0] for chunk in chunks]
        if all(map(math.isfinite, timestamps)) and timestamps == sorted(
            set(timestamps)
        ):
            frames = [
                (ts, to_image_array(chunk[8:], height, width))
                for ts, chunk in zip(timestamps, chunks)
            ]
    return Record(
        duration=duration,
        start=start,
        height=height,
        width=width,
        kinds=codec_types,
        frames=frames,
    )


def to_image_array(
    pixels: bytes | None, height: int | None, width: int | None
) -> np.ndarray | None:
    if (
        None in (pixels, height, width)
        or height < 1
        or not 0 < len(pixels) == height * width * 3
    ):
        return None
    return np.frombuffer(pixels, np.uint8).reshape(height, width, 3)


def resample_at_fps(frames: list[tuple], stop: float, fps: float) -> list[tuple]:
    """Return the last (timestamp, ...) frame per time slot up to ``stop``, forward-filling gaps."""
    slots = [math.floor(frame[0] * fps) for frame in frames]
    output_slots = range(slots[0], math.floor(stop * fps)) if frames else ()
    return [frames[bisect_right(slots, slot) - 1] for slot in output_slots]


def subsample_evenly(frames: list, max_frames: int) -> list:
    if len(frames) <= max_frames or max_frames == 1:
        return frames[:max_frames]
    step = (len(frames) - 1) / (max_frames - 1)
    return [
        frames[math.floor(index * step)] for index in range(max_frames - 1)
    ] + frames[-1:]


def compute_target_size(
    height: int, width: int, short_side: int | None, multiple: int | None
) -> list[int]:
    sides = [height, width]
    if short_side is not None:
        sides = [round(side * (short_side / min(height, width))) for side in sides]
    return [side // (multiple or 1) * (multiple or 1) for side in sides]


def resize_image(image: np.ndarray, height: int, width: int) -> np.ndarray:
    rows = [y * image.shape[0] // height for y in range(height)]
    return image[np.ix_(rows, [x * image.shape[1] // width for x in range(width)])]


def to_square_image(image: np.ndarray) -> np.ndarray:
    side = min(image.shape[:2])
    indices = [
        [(length - side) // 2 + i * side // 4 for i in range(4)]
        for length in image.shape[:2]
    ]
    return image[np.ix_(*indices)]


def to_planar_bytes(image: np.ndarray) -> bytes:
    return b"".join(image[:, :, channel].tobytes() for channel in range(3))


def cells(image: np.ndarray) -> dict[tuple[int, int], bytes]:
    return {
        (row, col): to_planar_bytes(image[2 * row : 2 * row + 2, 2 * col : 2 * col + 2])
        for row in range(image.shape[0] // 2)
        for col in range(image.shape[1] // 2)
    }


def normalize_pixels(pixels: bytes) -> list[float]:
    return [(byte - 128) / 128 for byte in pixels]


def is_valid_field_value(value, field: dict) -> bool:
    def is_number(x) -> bool:
        return type(x) in (int, float)

    def is_hex(x) -> bool:
        return isinstance(x, str) and bool(re.fullmatch("([0-9a-fA-F]{2})*", x))

    match field["dtype"]:
        case "BOOL":
            return isinstance(value, bool)
        case "INT8" | "INT16" | "INT32" | "INT64" as dtype:
            limit = 2 ** (int(dtype[3:]) - 1)
            return type(value) is int and -limit <= value < limit
        case "FLOAT" | "DOUBLE":
            return is_number(value)
        case "STRING" | "VARCHAR":
            limit = field.get("max_length", math.inf)
            return isinstance(value, str) and len(value.encode()) <= limit
        case "ARRAY":
            element_field = {"dtype": field["element_type"]}
            return isinstance(value, list) and all(
                is_valid_field_value(x, element_field) for x in value
            )
        case "JSON":
            return value is not None
        case "GEOMETRY":
            return is_hex(value)
        case "BINARY_VECTOR":
            return is_hex(value) and len(value) * 4 == field["dim"]
        case "SPARSE_FLOAT_VECTOR":
            return isinstance(value, dict) and all(
                re.fullmatch("[0-9]+", key) and is_number(weight)
                for key, weight in value.items()
            )
    return (
        isinstance(value, list)
        and len(value) == field["dim"]
        and all(map(is_number, value))
    )
