"""Column expressions for media timestamps (in seconds) and frame indices."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Frame limit for requests that do not specify one.
DEFAULT_MAX_FRAMES = 768


class TrimWindow(NamedTuple):
    """``duration`` may extend past the end of the video; ``playable`` is clamped to it."""

    start: Column
    stop: Column
    duration: Column
    playable: Column


def trim_window(
    stream_start: Column,
    stream_duration: Column,
    requested_start: Column,
    requested_end: Column,
) -> TrimWindow:
    """Clamp a requested window, whose bounds may be null, to a video stream.

    A start before the stream's start is clamped to it, and the window shrinks by the same amount.
    """
    start = F.greatest(stream_start, requested_start)
    stream_end = stream_start + stream_duration
    start_shift = F.coalesce(start - requested_start, F.lit(0.0))
    duration = F.least(stream_duration - start_shift, requested_end - start)
    return TrimWindow(
        start=start,
        stop=F.least(stream_end, requested_start + stream_duration, requested_end),
        duration=duration,
        playable=F.least(duration, stream_end - start),
    )


def fixed_rate_timestamp(start: Column, frame_id: Column, fps: Column) -> Column:
    """Return a frame's nominal timestamp at a constant frame rate."""
    return start + frame_id / fps


def evenly_spaced_timestamp(
    start: Column, span: Column, frame_id: Column, n_frames: Column
) -> Column:
    """Return a frame's timestamp with ``n_frames`` evenly spaced over ``span``, ends inclusive."""
    return F.when(n_frames > 1, start + frame_id * (span / (n_frames - 1))).otherwise(
        start
    )


def slot_end(slot: Column, fps: Column) -> Column:
    """Return the smallest ``t`` with ``floor(t * fps) > slot`` in double-precision arithmetic.

    ``(slot + 1) / fps`` can be off by one ULP, so the neighbouring doubles are also checked.
    """
    next_slot = slot + 1
    estimate = next_slot / fps
    steps = F.sequence(F.lit(-4), F.lit(4))
    candidates = F.transform(
        steps, lambda step: estimate + step * F.abs(estimate) * 2.0**-53
    )
    return F.array_min(F.filter(candidates, lambda time: time * fps >= next_slot))


def evenly_spaced_index(
    index: Column, n_available: Column, n_samples: Column
) -> Column:
    """Map sample ``index`` to its position when downsampling ``n_available`` to ``n_samples``.

    The first and last items are always included, except that a single sample takes the first.
    """
    last_position = n_available - 1
    last_sample = n_samples - 1
    return (
        F.when((n_available <= n_samples) | (index == 0), index)
        .when(index == last_sample, last_position)
        .otherwise(F.floor(index * (last_position / last_sample)))
    )


def padding_needed(n_frames: Column, factor: Column) -> Column:
    """Return the number of frames needed to pad ``n_frames`` to a multiple of ``factor``."""
    return F.pmod(-n_frames, factor)
