"""Executor-side frame selection and video decoding.

A *cut* requests a time window of a video at a given frame rate and resolution. Decoding has two
stages. The first selects each cut's frames using only their timestamps and groups them into small
*parts*. The second decodes the pixels of each part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa

from framevec.batches import BATCH_BYTES, Batches, extend_batch, to_binary
from framevec.errors import BadVideoError
from framevec.functions.pictures import channels_first
from framevec.notes import NOTE_ARROW_TYPE, new_note
from framevec.sources.decoders import Decoder, RawDecoder, ProbedVideo

FRAMES_PER_PART = 64
MAX_REPEATS = 1024
# An excerpt of in-table content is finalized at this many distinct frames or total selections.
FRAMES_PER_EXCERPT = 256
PICKS_PER_EXCERPT = 1024
_PARTS_PER_BATCH = 2048

# ``start`` and ``stop`` are nullable timestamp bounds. ``origin`` and ``span`` define the nominal
# timestamps. A null ``fps`` keeps every frame. A cut with a ``refusal`` is reported, not decoded.
# Output is subsampled to ``max_frames`` and padded to a multiple of ``temporal_factor``, if set.
CUT_TYPE = pa.struct(
    {
        "request_id": pa.int64(),
        **dict.fromkeys(("start", "stop", "origin", "span", "fps"), pa.float64()),
        **dict.fromkeys(
            ("height", "width", "max_frames", "temporal_factor"), pa.int32()
        ),
        "refusal": pa.string(),
    }
)
# A selected frame fills ``n_repeats`` outputs starting at ``frame_id`` (several if a gap follows).
# ``n_thinned`` counts earlier outputs dropped by subsampling, which its nominal timestamp includes.
PICK_FIELDS = {
    "frame_no": pa.int64(),
    "source_ts": pa.float64(),
    "frame_id": pa.int64(),
    "n_repeats": pa.int64(),
    "n_thinned": pa.int64(),
}
# ``group_id`` identifies the cuts that share an open file or an excerpt. ``n_frames`` is a cut's
# output frame count before subsampling or padding.
_SHARED_FIELDS = {
    "video_path": pa.string(),
    "group_id": pa.int64(),
    "cut": CUT_TYPE,
    "n_frames": pa.int64(),
    "note": NOTE_ARROW_TYPE,
}
_SIZE_FIELDS = {"height": pa.int32(), "width": pa.int32()}
PARTS_SCHEMA = pa.schema(
    {
        **_SHARED_FIELDS,
        "video": pa.struct({"source": pa.string(), **_SIZE_FIELDS}),
        "seek": pa.float64(),
        **{name: pa.list_(dtype) for name, dtype in PICK_FIELDS.items()},
    }
)
# An excerpt holds a subset of a video's frames, along with the parts that need only those frames.
EXCERPTS_SCHEMA = pa.schema(
    {"content": pa.binary(), "parts": pa.list_(pa.struct(PARTS_SCHEMA))}
)
FRAMES_SCHEMA = pa.schema(
    {**_SHARED_FIELDS, **PICK_FIELDS, **_SIZE_FIELDS, "pixels": pa.binary()}
)


def select_frames(
    timestamps: np.ndarray, cut: dict, frame_limit: int | None = None
) -> tuple[dict[str, np.ndarray], int]:
    """Return the source frames selected for a cut and the total output frame count.

    At a fixed frame rate, each slot ``floor(time * fps)`` up to ``stop`` uses the last frame at or
    before it. Long gaps are split into runs of bounded length. Outputs from ``frame_limit`` onward
    are only counted, as one final run. Each ``frame_id`` must fit in 32 bits; if the output is
    limited or subsampled, the count must fit in 64 bits instead. Longer cuts are rejected.
    """
    if cut.get("refusal"):
        raise BadVideoError("decode", cut["refusal"])
    low = 0 if cut["start"] is None else timestamps.searchsorted(cut["start"])
    high = (
        len(timestamps) if cut["stop"] is None else timestamps.searchsorted(cut["stop"])
    )
    if cut["fps"] is None or high <= low:
        frame_nos = np.arange(low, high)
        n_outputs = len(frame_nos)
        frame_ids = frame_nos - low
    else:
        slots = np.floor(timestamps[low:high] * cut["fps"])
        n_slots = np.floor(cut["stop"] * cut["fps"]) - slots[0]
        is_subsampled = n_slots > (cut.get("max_frames") or math.inf)
        if not (
            n_slots <= 2**31
            if frame_limit is None and not is_subsampled
            else n_slots < 2**63
        ):
            raise BadVideoError("decode", "the video is too long to number its samples")
        n_outputs = int(n_slots)
        n_within_limit = (
            n_outputs if frame_limit is None else min(n_outputs, frame_limit)
        )
        slots -= slots[0]
        run_starts = [0] if is_subsampled else np.arange(0, n_within_limit, MAX_REPEATS)
        boundaries = (slots[slots < n_within_limit], run_starts, [n_within_limit])
        frame_ids = np.unique(np.concatenate(boundaries))
        frame_ids = frame_ids[frame_ids < n_outputs].astype(np.int64)
        frame_nos = slots.searchsorted(frame_ids, "right") + (low - 1)
    selection = {
        "frame_no": frame_nos,
        "source_ts": timestamps[frame_nos],
        "frame_id": frame_ids,
        "n_repeats": np.append(frame_ids[1:], n_outputs)[: len(frame_ids)] - frame_ids,
    }
    return selection, n_outputs


def subsample_and_pad(
    selection: dict[str, np.ndarray], n_outputs: int, cut: dict
) -> dict[str, np.ndarray]:
    """Subsample outputs uniformly, including both endpoints, then pad by repeating the last one."""
    selection = selection | {"n_thinned": np.zeros_like(selection["frame_id"])}
    if n_outputs > (cut["max_frames"] or n_outputs):
        sampled_ids = np.linspace(0, n_outputs - 1, cut["max_frames"]).astype(np.int64)
        indices = selection["frame_id"].searchsorted(sampled_ids, "right") - 1
        new_ids = np.arange(len(sampled_ids))
        selection = {name: values[indices] for name, values in selection.items()}
        selection |= {
            "frame_id": new_ids,
            "n_repeats": np.ones_like(sampled_ids),
            "n_thinned": sampled_ids - new_ids,
        }
    padding = np.zeros_like(selection["n_repeats"])
    padding[-1:] = -selection["n_repeats"].sum() % (cut["temporal_factor"] or 1)
    return selection | {"n_repeats": selection["n_repeats"] + padding}


def _build_failure_record(error: BadVideoError) -> dict:
    return {"note": new_note(error.stage, error.reason)}


def _split_cut_into_parts(
    video: ProbedVideo, timestamps: np.ndarray, cut: dict, frame_limit: int | None
) -> Iterator[dict]:
    try:
        selection, n_outputs = select_frames(
            timestamps, cut, None if cut["max_frames"] else frame_limit
        )
    except BadVideoError as error:
        yield _build_failure_record(error)
        return
    selection = subsample_and_pad(selection, n_outputs, cut)
    yield {"note": new_note("decode", n_frames=int(selection["n_repeats"].sum()))}
    part_size = min(
        FRAMES_PER_PART, math.ceil(8 * BATCH_BYTES / (cut["height"] * cut["width"] * 3))
    )
    if isinstance(video.source, pa.Buffer):
        # These frames may be shuffled at source resolution, and reading a part needs no subprocess.
        part_size = min(
            part_size, math.ceil(BATCH_BYTES / (video.height * video.width * 3))
        )
    for start in range(0, len(selection["frame_no"]), part_size):
        part = {
            name: values[start : start + part_size]
            for name, values in selection.items()
        }
        first_frame = part["frame_no"][0]
        seek = (
            (timestamps[first_frame - 1] + timestamps[first_frame]) / 2
            if first_frame
            else None
        )
        yield {**part, "video": video._asdict(), "seek": seek, "n_frames": n_outputs}


def _open(
    decoder: Decoder, row: dict, source: pa.Scalar
) -> tuple[ProbedVideo, np.ndarray, BadVideoError | None]:
    """Return ``(video, timestamps, error)`` for a row. On error, the timestamps are empty."""
    is_binary = source.is_valid and source.type in (pa.binary(), pa.large_binary())
    video = ProbedVideo(
        source.as_buffer() if is_binary else source.as_py(), row["height"], row["width"]
    )
    if row["failure"]:
        return video, np.empty(0), BadVideoError(row["failed_stage"], row["failure"])
    try:
        return video, decoder.frame_times(video), None
    except BadVideoError as error:
        return video, np.empty(0), error


def _plan_parts(
    decoder: Decoder, frame_limit: int | None, videos: pa.RecordBatch
) -> Iterator[dict]:
    """Yield each cut's status note, then its parts. Frame timestamps are read once per row."""
    for row, source in zip(videos.drop_columns("source").to_pylist(), videos["source"]):
        video, timestamps, error = _open(decoder, row, source)
        shared_fields = {
            "video_path": row["video_path"],
            "group_id": row["cuts"][0]["request_id"],
        }
        for cut in sorted(row["cuts"], key=lambda c: c["start"] or 0):
            parts = (
                [_build_failure_record(error)]
                if error
                else _split_cut_into_parts(video, timestamps, cut, frame_limit)
            )
            yield from ({**shared_fields, "cut": cut, **part} for part in parts)


def _build_frame_batch(parts: list[dict], stacks: list[np.ndarray]) -> pa.RecordBatch:
    frame_counts = [len(stack) for stack in stacks]
    part_metadata = pa.RecordBatch.from_pylist(parts, pa.schema(_SHARED_FIELDS))
    batch = part_metadata.take(np.repeat(np.arange(len(parts)), frame_counts))
    byte_lengths = np.repeat([stack[0].size for stack in stacks], frame_counts)
    return extend_batch(
        batch,
        FRAMES_SCHEMA,
        **{
            name: np.concatenate([part[name] for part in parts]) for name in PICK_FIELDS
        },
        **{dim: batch["cut"].field(dim) for dim in _SIZE_FIELDS},
        pixels=to_binary(np.concatenate(stacks, axis=None), byte_lengths),
    )


def _decode_parts(decoder: Decoder, planar: bool, parts: Iterator[dict]) -> Batches:
    """Decode each part's frames, combining small parts into batches of bounded size."""
    for group in batched(parts, _PARTS_PER_BATCH):
        notes = [part for part in group if part.get("note")]
        decoded_parts, stacks, n_bytes = [], [], 0
        for part in (part for part in group if not part.get("note")):
            video = ProbedVideo(**part["video"])
            cut = part["cut"]
            frame_nos = np.asarray(part["frame_no"])
            try:
                stack = decoder.pictures(
                    video, frame_nos, cut["height"], cut["width"], part["seek"]
                )
            except BadVideoError as error:
                notes.append(part | _build_failure_record(error))
                continue
            decoded_parts.append(part)
            stacks.append(channels_first(stack) if planar else stack)
            n_bytes += stack.nbytes
            if n_bytes >= BATCH_BYTES:
                yield _build_frame_batch(decoded_parts, stacks)
                decoded_parts, stacks, n_bytes = [], [], 0
        if decoded_parts:
            yield _build_frame_batch(decoded_parts, stacks)
        if notes:
            yield extend_batch(
                pa.RecordBatch.from_pylist(notes, pa.schema(_SHARED_FIELDS)),
                FRAMES_SCHEMA,
            )


def decode_content(frame_limit: int | None, planar: bool, videos: Batches) -> Batches:
    """Select and decode frames in a single pass, for videos whose bytes are stored in the rows."""
    decoder = RawDecoder()
    for batch in videos:
        yield from _decode_parts(
            decoder, planar, _plan_parts(decoder, frame_limit, batch)
        )


def pick_parts(decoder: Decoder, frame_limit: int | None, videos: Batches) -> Batches:
    """Select frames from video files and yield :data:`PARTS_SCHEMA` batches (stage 1)."""
    for batch in videos:
        for parts in batched(
            _plan_parts(decoder, frame_limit, batch), _PARTS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(parts, PARTS_SCHEMA)


def decode_parts(decoder: Decoder, planar: bool, parts: Batches) -> Batches:
    """Decode parts of video files into :data:`FRAMES_SCHEMA` batches (stage 2)."""
    return _decode_parts(
        decoder, planar, (part for batch in parts for part in batch.to_pylist())
    )


def cut_excerpts(
    most_frames: int, most_picks: int, frame_limit: int | None, videos: Batches
) -> Batches:
    """Split in-table content into :data:`EXCERPTS_SCHEMA` batches without decoding (stage 1)."""
    for batch in videos:
        for parts in batched(
            _plan_parts(RawDecoder(), frame_limit, batch), _PARTS_PER_BATCH
        ):
            rows = [{"parts": [part for part in parts if part.get("note")]}]
            n_bytes = 0
            frame_parts = (part for part in parts if not part.get("note"))
            for _, video_parts in groupby(
                frame_parts, key=lambda p: id(p["video"]["source"])
            ):
                for adjacent_parts in _group_adjacent_parts(
                    video_parts, most_frames, most_picks
                ):
                    rows.append(_build_excerpt(adjacent_parts))
                    n_bytes += len(rows[-1]["content"])
                    if n_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, EXCERPTS_SCHEMA)
                        rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, EXCERPTS_SCHEMA)


def _group_adjacent_parts(
    parts: Iterator[dict], most_frames: int, most_picks: int
) -> Iterator[list[dict]]:
    """Group one video's parts by the frames they need, so that overlapping cuts share frames."""
    group, group_frames, n_selected = [], set(), 0
    for part in sorted(parts, key=lambda p: p["frame_no"][0]):
        part_frames = set(part["frame_no"].tolist())
        video = part["video"]
        capacity = min(
            most_frames, BATCH_BYTES / (video["height"] * video["width"] * 3)
        )
        if n_selected >= most_picks or (
            len(group_frames) >= capacity and not part_frames <= group_frames
        ):
            yield group
            group, group_frames, n_selected = [], set(), 0
        group.append(part)
        group_frames |= part_frames
        n_selected += len(part["frame_no"])
    yield group


def _build_excerpt(parts: list[dict]) -> dict:
    video = ProbedVideo(**parts[0]["video"])
    frame_nos = np.unique(np.concatenate([part["frame_no"] for part in parts]))
    dimensions = {"height": video.height, "width": video.width}
    shared_fields = {"video": dimensions, "group_id": parts[0]["cut"]["request_id"]}
    reindexed_parts = [
        p | shared_fields | {"frame_no": frame_nos.searchsorted(p["frame_no"])}
        for p in parts
    ]
    return {"content": RawDecoder().excerpt(video, frame_nos), "parts": reindexed_parts}


def decode_excerpts(planar: bool, excerpts: Batches) -> Batches:
    """Decode excerpts of in-table content into :data:`FRAMES_SCHEMA` batches (stage 2)."""
    for batch in excerpts:
        parts = (
            part
            | {
                "video": part["video"]
                and part["video"] | {"source": content.as_buffer()}
            }
            for content, excerpt_parts in zip(
                batch["content"], batch["parts"].to_pylist()
            )
            for part in excerpt_parts
        )
        yield from _decode_parts(RawDecoder(), planar, parts)
