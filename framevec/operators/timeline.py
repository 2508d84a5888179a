"""Trim, resample, downsample and pad videos that are stored as one row per frame.

A frame has ``video_path``, ``frame_no``, a timestamp ``ts`` and a duration ``shown_for``. Frames
without a timestamp are ignored, duplicates are dropped, and *frame order* is by timestamp, then by
frame number. One video may account for most of the table, so no operator sends a whole video to one
task, and ordering is computed on narrow rows before any pixel data is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framevec.functions.timing import (
    DEFAULT_MAX_FRAMES,
    evenly_spaced_index,
    fixed_rate_timestamp,
    padding_needed,
    slot_end,
)
from framevec.operators.pixels import FRAME_KEY
from framevec.operators.skew import (
    LookupTable,
    explode_range,
    add_running_aggregates,
    salted_join,
)
from framevec.operators.versions import latest_per_key

POSITIONS_PER_BLOCK = 16
SLOTS_PER_BLOCK = 4096


def _distinct_timestamped_frames(frames: DataFrame, *columns: str) -> DataFrame:
    return (
        frames.where("ts IS NOT NULL")
        .select(*FRAME_KEY, *columns)
        .dropDuplicates(FRAME_KEY)
    )


def _join_pixels(df: DataFrame, frames: DataFrame) -> DataFrame:
    """Join each row with its pixel data, reusing the shuffle that deduplicates frames."""
    return df.join(
        _distinct_timestamped_frames(frames, "pixels").hint("merge"), FRAME_KEY
    )


def _frame_end_time() -> Column:
    return F.expr("ts + coalesce(shown_for, 0)")


def _merge(
    frame_index: DataFrame, boundaries: DataFrame | None = None, **maxima: Column
) -> DataFrame:
    """Match time boundaries to frame positions by sorting both together within each video.

    Each row gets a ``position`` (the number of preceding frames) and the running ``maxima`` of
    frame columns. ``boundaries`` has ``video_path``, ``ts`` and ``request_id``. A boundary sorts
    before frames with the same timestamp. Frame rows have a null ``request_id``.
    """
    rows, order = frame_index, ["ts", "frame_no"]
    if boundaries is not None:
        rows = frame_index.unionByName(boundaries, allowMissingColumns=True)
        order = [*order, "request_id"]
    is_frame = F.col("frame_no").isNotNull()
    frame_maxima = {name: F.when(is_frame, value) for name, value in maxima.items()}
    merged = add_running_aggregates(
        rows, "video_path", order, {"position": is_frame.cast("int")}, frame_maxima
    )
    return merged.withColumn("position", F.col("position") - is_frame.cast("int"))


def number_frames(frames: DataFrame) -> DataFrame:
    """Return timestamped frames, without pixel data, with their ``position`` in frame order."""
    return _merge(_distinct_timestamped_frames(frames, "ts", "shown_for"))


def _locate_windows(
    frame_index: DataFrame, requests: DataFrame, **maxima: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered frames and each non-empty request window as positions ``[low, high)``.

    Windows keep the request's other columns, and get the ``maxima`` of the frames before ``high``.
    """
    request_cols = [name for name in requests.columns if name != "start_time"]
    bounds_sql = (
        "coalesce(start_time, double('-inf')), coalesce(end_time, double('inf'))"
    )
    boundaries = requests.where("video_path IS NOT NULL").select(
        *request_cols,
        F.posexplode(F.expr(f"array({bounds_sql})")).alias("is_end", "ts"),
    )
    merged = _merge(frame_index, boundaries, **maxima)
    windows = (
        merged.where("frame_no IS NULL")
        .groupBy(request_cols)
        .agg(
            F.min_by("position", "is_end").alias("low"),
            F.max_by("position", "is_end").alias("high"),
            *(F.max(name).alias(name) for name in maxima),
        )
    )
    numbered = merged.where("frame_no IS NOT NULL").select(
        *frame_index.columns, "position"
    )
    return numbered, windows.where("low < high")


def trim(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's frames with ``start_time <= ts < end_time``, numbered as ``frame_id``.

    The range join is binned into blocks of positions, so its cost scales with the output size.
    """
    frames = LookupTable(requests.select("video_path").distinct()).prefilter(frames)
    numbered, windows = _locate_windows(
        _distinct_timestamped_frames(frames, "ts"),
        requests.select("request_id", "video_path", "start_time", "end_time"),
    )
    blocks_sql = (
        f"sequence(low div {POSITIONS_PER_BLOCK}, (high - 1) div {POSITIONS_PER_BLOCK})"
    )
    with_pixels = _join_pixels(numbered, frames)
    joined = salted_join(
        windows.withColumn("block", F.explode(F.expr(blocks_sql))),
        with_pixels.withColumn("block", F.expr(f"position div {POSITIONS_PER_BLOCK}")),
        ["video_path", "block"],
        fan_out=POSITIONS_PER_BLOCK,
    )
    return joined.where("position >= low AND position < high").selectExpr(
        "request_id", "position - low AS frame_id", *FRAME_KEY, "ts", "pixels"
    )


def resample(frames: DataFrame, fps: float = 1.0) -> DataFrame:
    """Resample videos to a constant frame rate, with a new ``frame_id`` and nominal ``ts``.

    Each slot ``floor(ts * fps)`` takes the last frame in or before it, so gaps are forward-filled.
    Superseded frames in a slot are dropped before the shuffle. The next occupied slot is looked up
    within each block of slots, and across blocks using one summary row per block.
    """
    slotted = frames.where("ts IS NOT NULL").withColumn(
        "slot", F.floor(F.col("ts") * fps)
    )
    slots = (
        slotted.groupBy("video_path", "slot")
        .agg(F.min("ts").alias("first"), F.max(_frame_end_time()).alias("end"))
        .withColumn("block", F.floor(F.col("slot") / SLOTS_PER_BLOCK))
    )
    video_window = Window.partitionBy("video_path")
    blocks = slots.groupBy("video_path", "block").agg(
        F.min(F.min("first")).over(video_window).alias("origin"),
        F.floor(F.max(F.max("end")).over(video_window) * fps).alias("end_slot"),
        F.lead(F.min("slot")).over(video_window.orderBy("block")).alias("next_block"),
    )
    next_slot = F.lead("slot").over(
        Window.partitionBy("video_path", "block").orderBy("slot")
    )
    slot_ranges = slots.join(blocks, ["video_path", "block"]).select(
        "video_path",
        "slot",
        "origin",
        F.least(next_slot, "next_block", "end_slot").alias("until"),
    )
    latest_frames = latest_per_key(
        slotted.select("video_path", "slot", "frame_no", "ts", "pixels"),
        key=["video_path", "slot"],
        order=["ts", "frame_no"],
    ).join(slot_ranges.hint("merge"), ["video_path", "slot"])
    outputs = explode_range(
        latest_frames, "output", F.col("slot"), F.col("until"), ["video_path"]
    )
    frame_id = F.col("output") - F.floor(F.col("origin") * fps)
    return outputs.select(
        "video_path",
        frame_id.alias("frame_id"),
        fixed_rate_timestamp(F.col("origin"), frame_id, F.lit(fps)).alias("ts"),
        "frame_no",
        F.col("ts").alias("source_ts"),
        "pixels",
    )


def _max_frames() -> Column:
    return F.coalesce("max_frames", F.lit(DEFAULT_MAX_FRAMES)).alias("max_frames")


def limit_frames(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Downsample each requested video to at most ``max_frames`` evenly spaced frames.

    Target positions are computed from the video's frame count, so only those are joined.
    """
    numbered = number_frames(frames)
    with_counts = LookupTable(
        numbered.groupBy("video_path").count(), ["video_path"]
    ).join(requests)
    with_counts = with_counts.select("request_id", "video_path", "count", _max_frames())
    n_frames = F.col("count")
    max_frames = F.col("max_frames")
    targets = explode_range(
        with_counts, "frame_id", F.lit(0), F.least(n_frames, max_frames), ["request_id"]
    )
    targets = targets.select(
        "request_id",
        F.col("frame_id").cast("int"),
        "video_path",
        evenly_spaced_index(F.col("frame_id"), n_frames, max_frames).alias("position"),
    )
    selected = salted_join(targets, numbered, ["video_path", "position"])
    return selected.select("request_id", "frame_id", *FRAME_KEY, "ts")


def pad(frames: DataFrame, factor: int) -> DataFrame:
    """Repeat each video's last frame until its frame count is a multiple of ``factor``.

    Padding frames are flagged with ``is_padding`` and spaced by the last frame's ``shown_for``.
    """
    numbered = number_frames(frames)
    n_padding = padding_needed(F.col("position") + 1, F.lit(factor))
    padding = (
        latest_per_key(numbered, ["video_path"], ["position"])
        .where(n_padding > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(1), n_padding)))
    )
    outputs = numbered.withColumn("step", F.lit(0)).unionByName(padding)
    return _join_pixels(outputs, frames).selectExpr(
        "video_path",
        "position + step AS frame_id",
        "frame_no",
        "if(step = 0, ts, ts + step * coalesce(shown_for, 1)) AS ts",
        "step > 0 AS is_padding",
        "pixels",
    )


def _measure_windows(numbered: DataFrame, windows: DataFrame) -> DataFrame:
    """Add each window's ``first_slot`` and ``n_entries``, its length after resampling.

    This requires the latest end time of the window's frames. The running maximum ``outlasting``
    provides it, unless it comes from a frame before the window. All of the window's frames are
    scanned only in that case, when the whole window falls within one frame's display duration.
    """
    is_end_known = F.expr("fps IS NULL OR outlasting.ts >= earliest")
    scan_stop = F.when(is_end_known, F.col("low") + 1).otherwise(F.col("high"))
    scanned_frames = salted_join(
        explode_range(windows, "position", F.col("low"), scan_stop, ["request_id"]),
        numbered,
        ["video_path", "position"],
    )
    frame_end = F.when(is_end_known, F.col("outlasting.until")).otherwise(
        _frame_end_time()
    )
    slot_bounds = scanned_frames.groupBy(windows.drop("outlasting").columns).agg(
        F.floor(F.min("ts") * F.col("fps")).alias("first_slot"),
        F.floor(F.least(F.max(frame_end), "end_time") * F.col("fps")).alias("end_slot"),
    )
    return slot_bounds.withColumn(
        "n_entries", F.expr("coalesce(end_slot - first_slot, high - low)")
    )


def _resolve_source_frames(numbered: DataFrame, outputs: DataFrame) -> DataFrame:
    """Resolve each output's ``entry`` to its source frame.

    This is an as-of join to the last frame before a cutoff: by timestamp if the request has an
    ``fps``, and by position otherwise. Both cases are handled in a single sort.
    """
    slot_end_time = slot_end(F.expr("first_slot + entry"), F.col("fps"))
    cutoffs = outputs.select(
        F.struct("video_path", F.expr("int(fps IS NULL) AS by_position")).alias("axis"),
        F.coalesce(slot_end_time, F.expr("low + entry + 1")).alias("point"),
        *("request_id", "frame_id", "is_padding"),
    )
    frame_points = numbered.select(
        *FRAME_KEY,
        F.posexplode(F.array("ts", "position")).alias("by_position", "point"),
    ).select(F.struct("video_path", "by_position").alias("axis"), "point", "frame_no")
    matched = add_running_aggregates(
        frame_points.unionByName(cutoffs, allowMissingColumns=True),
        "axis",
        ["point", "frame_no", "request_id"],
        sums={},
        maxima={
            "last": F.when(F.col("frame_no").isNotNull(), F.struct("point", "frame_no"))
        },
    )
    return matched.where("request_id IS NOT NULL").select(
        "request_id", F.col("frame_id").cast("int"), "last.frame_no", "is_padding"
    )


def select_clips(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Select the model's input frames for each request: trim, resample, limit, then pad.

    The steps are composed as arithmetic on positions and slots, and only outputs within the frame
    limit are looked up. The cost of many requests for a long video thus scales with the output size.
    """
    frame_index = _distinct_timestamped_frames(frames, "ts", "shown_for")
    valid_requests = requests.select(
        *("request_id", "video_path", "start_time", "end_time", "fps"),
        F.expr("coalesce(start_time, double('-inf')) AS earliest"),
        F.expr("coalesce(temporal_factor, 1) AS factor"),
        _max_frames(),
    ).where("coalesce(fps, 1) > 0 AND max_frames > 0 AND factor > 0")
    frame_interval = F.struct(_frame_end_time().alias("until"), "ts")
    numbered, windows = _locate_windows(
        frame_index, valid_requests, outlasting=frame_interval
    )
    sized_windows = _measure_windows(numbered, windows).where("n_entries > 0")

    frame_id = F.col("frame_id")
    n_selected = F.least("n_entries", "max_frames")
    n_outputs = n_selected + padding_needed(n_selected, F.col("factor"))
    entry = evenly_spaced_index(
        F.least(frame_id, n_selected - 1), F.col("n_entries"), F.col("max_frames")
    )
    outputs = explode_range(
        sized_windows, "frame_id", F.lit(0), n_outputs, ["request_id"]
    ).withColumns({"is_padding": frame_id >= n_selected, "entry": entry})
    return _resolve_source_frames(numbered, outputs)
