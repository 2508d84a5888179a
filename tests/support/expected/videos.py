from __future__ import annotations

import math
from collections import Counter
from functools import cache
from types import SimpleNamespace as Record

import numpy as np

from tests.support.plain import (
    PATCH_COLLECTION,
    POOLED_COLLECTION,
    as_bfloat16,
    resample_at_fps,
    cells,
    coalesce,
    is_valid_frame_key,
    group_by,
    normalize_pixels,
    mean,
    compute_target_size,
    to_planar_bytes,
    drop_nulls,
    parse_video,
    resize_image,
    to_square_image,
    subsample_evenly,
    top_folder,
)


class VideoJobsReference:
    """Reference implementations of the jobs that process video files."""

    @cache
    def files(self) -> dict[str, Record | None]:
        return {
            row.video_path: parse_video(row.file_bytes)
            for row in self.table("video_files")
        }

    def video_rows(self) -> list[Record]:
        suffixes = (".mp4", ".avi", ".mov", ".mkv")
        return [
            r
            for r in self.table("video_files")
            if r.video_path.lower().endswith(suffixes)
        ]

    def videos(self) -> dict[str, Record | None]:
        return {
            row.video_path: self.files()[row.video_path] for row in self.video_rows()
        }

    @cache
    def playable(self) -> dict[str, Record]:
        return {
            path: v for path, v in self.videos().items() if v and v.frames is not None
        }

    @cache
    def samples(self) -> list[tuple[str, int, np.ndarray]]:
        return [
            (path, frame_id, image)
            for path, v in self.playable().items()
            for frame_id, (_, image) in enumerate(
                resample_at_fps(v.frames, v.start + v.duration, 1)
            )
        ]

    @cache
    def _checkpoint(self, model: str) -> tuple[np.ndarray, np.ndarray]:
        encoder = next(row for row in self.table("encoders") if row.model_name == model)
        return np.array(encoder.weights), np.array(encoder.bias)

    def encode(
        self, image: np.ndarray, feature: str, model: str = "grid32"
    ) -> dict[tuple, list]:
        """Return the image's embeddings for one feature, keyed by position within the frame."""
        weights, bias = self._checkpoint(model)
        source = image if feature.startswith("video") else to_square_image(image)
        grid = {
            pos: (normalize_pixels(patch) @ weights + bias).clip(-1, 1)
            for pos, patch in cells(source).items()
        }
        if feature == "video_embedding":
            return {pos: vector.tolist() for pos, vector in grid.items()}
        if feature == "video_embedding_pooling":
            return {(): mean(list(grid.values()))} if grid else {}
        tokens = [np.max(list(grid.values()), axis=0), *grid.values()]
        if feature == "token_embedding":
            return {(index,): token.tolist() for index, token in enumerate(tokens)}
        return {(): (tokens[0] / 2).tolist()}

    @cache
    def ingested(self, feature: str, model: str = "grid32") -> list[tuple]:
        return [
            (path, frame_id, *pos, vector)
            for path, frame_id, image in self.samples()
            if is_valid_frame_key(path, frame_id)
            for pos, vector in self.encode(image, feature, model).items()
        ]

    def ingest_patch_features(self):
        return self.ingested("video_embedding")

    def ingest_pooled_features(self):
        return self.ingested("video_embedding_pooling", "grid1152")

    def ingest_token_features(self):
        return self.ingested("token_embedding", "token16")

    def ingest_pooler_features(self):
        return self.ingested("pooler_output", "token16")

    def stream_ingest_videos(self):
        return self.ingested("video_embedding_pooling")

    ingest_into_vector_store = stream_ingest_videos

    def folder_features(self):
        for path, video in self.videos().items():
            status = (
                "no_samples"
                if path in self.playable()
                else "decode" if video else "probe"
            )
            samples = (
                resample_at_fps(video.frames, video.start + video.duration, 1)
                if video and video.frames
                else []
            )
            if not samples:
                yield path, -1, status, None, None, None
            for frame_id, (ts, image) in enumerate(samples):
                vector = self.encode(image, "video_embedding_pooling").get(())
                yield path, frame_id, "ok", video.start + frame_id, ts, vector

    def ingest_scaled_half_precision(self):
        for path, video in self.playable().items():
            samples = (
                resample_at_fps(video.frames, video.start + video.duration, 2)
                if is_valid_frame_key(path)
                else []
            )
            for frame_id, (_, image) in enumerate(samples[:32768]):
                scaled = resize_image(
                    image, *compute_target_size(video.height, video.width, 4, 2)
                )
                for pos, vector in self.encode(scaled, "video_embedding").items():
                    yield path, frame_id, *pos, as_bfloat16(vector)

    def ingest_both_features(self):
        yield from ((PATCH_COLLECTION, *row) for row in self.ingest_patch_features())
        for path, frame_id, vector in self.stream_ingest_videos():
            yield POOLED_COLLECTION, path, frame_id, -1, -1, vector

    def run_configured_phases(self):
        for phase_index, phase in enumerate(self.config("weekly")["phases"]):
            for feature in phase["model"]["features"]:
                stored = self.ingested(feature, phase["model"]["name"])
                for path, rows in group_by(stored, lambda row: row[0]).items():
                    abs_sum = sum(abs(value) for row in rows for value in row[-1])
                    counts = len({row[1] for row in rows}), len(rows)
                    yield phase_index, phase["db"][
                        "name"
                    ], f"{feature}_collection", path, *counts, abs_sum

    def quarantine_bad_videos(self):
        n_samples = Counter(path for path, *_ in self.samples())
        n_rows = Counter(path for path, *_ in self.ingest_patch_features())
        for row in self.video_rows():
            path, video = row.video_path, self.files()[row.video_path]
            if path not in self.playable():
                stage = (
                    "decode" if video else "read" if row.file_bytes is None else "probe"
                )
                yield path, stage, None, 0
                continue
            n_expected = n_samples[path] * (video.height // 2) * (video.width // 2)
            outcome = "write" if n_rows[path] < n_expected else "done"
            if n_samples[path] and not n_expected:
                outcome = "encode"
            yield path, outcome, n_samples[path], n_rows[path]

    def _after_redoing(self, table_name: str, feature: str, skipped_paths: set[str]):
        reprocessed = self.playable().keys() - skipped_paths
        yield from (
            (*row, True) for row in self.ingested(feature) if row[0] in reprocessed
        )
        yield from (
            (*key, row.vector, False)
            for key, row in self.current(table_name).items()
            if key[0] not in reprocessed
        )

    def resume_stopped_ingest(self):
        finished_paths = {attempt.video_path for attempt in self.ok_attempts(1)}
        return self._after_redoing("stored_patches", "video_embedding", finished_paths)

    def refresh_changed_videos(self):
        stale_paths = {
            path for phase, path, *_ in self.list_pending_videos() if phase == 0
        }
        return self._after_redoing(
            "stored_frames",
            "video_embedding_pooling",
            self.videos().keys() - stale_paths,
        )

    def append_rerun(self):
        rows_by_key = self.places("stored_frames")
        for key, rows in rows_by_key.items():
            yield from (
                (*key, version, row.vector, False)
                for version, row in enumerate(rows, 1)
            )
        for *key, vector in self.stream_ingest_videos():
            yield *key, len(rows_by_key.get(tuple(key), ())) + 1, vector, True

    def probe_videos(self):
        for path, video in self.videos().items():
            if video:
                stream_info = len(video.kinds), video.kinds.index("video")
                yield path, True, video.duration, *stream_info, video.width, video.height, video.start
            else:
                yield path, False, *[None] * 6

    def estimate_ingest_volume(self):
        for folder, paths in group_by(self.videos(), top_folder).items():
            probed = drop_nulls(*(self.files()[path] for path in paths))
            frame_counts = [
                max(math.floor(v.start + v.duration) - math.floor(v.start), 0)
                for v in probed
            ]
            n_rows = sum(
                count * (v.height // 2) * (v.width // 2)
                for count, v in zip(frame_counts, probed)
            )
            seconds = math.fsum(v.duration for v in probed)
            yield folder, len(paths), len(probed), seconds, sum(
                frame_counts
            ), n_rows, n_rows * 4608

    def decode_all_frames(self):
        for path, video in self.playable().items():
            for index, (ts, image) in enumerate(video.frames):
                nominal_ts = video.start + index * (
                    video.duration / max(len(video.frames) - 1, 1)
                )
                yield path, index, ts, nominal_ts, video.height, video.width, to_planar_bytes(
                    image
                )

    def extract_with_user_encoder(self):
        for path, frame_id, image in self.samples():
            channel_means = [
                [sum(patch[i : i + 4]) / 4 for i in (0, 4, 8)]
                for patch in cells(image).values()
            ]
            grid_shape = image.shape[0] // 2, image.shape[1] // 2
            if channel_means:
                yield path, frame_id, "video_embedding", *grid_shape, channel_means
                yield path, frame_id, "video_embedding_pooling", *grid_shape, [
                    mean(channel_means)
                ]

    def resolve_trim_windows(self):
        for request in self.table("load_requests"):
            video = self.files().get(request.video_path)
            if not video:
                yield request.request_id, "no_source", None, None, None
                continue
            start = max(drop_nulls(video.start, request.start_time))
            duration = video.duration - (start - coalesce(request.start_time, start))
            duration = min(duration, coalesce(request.end_time, math.inf) - start)
            playable = min(duration, video.start + video.duration - start)
            yield request.request_id, (
                "ok" if playable > 0 else "empty"
            ), start, duration, playable

    def resolve_target_sizes(self):
        for request in self.table("load_requests"):
            video = self.files().get(request.video_path)
            resize_args = request.short_side, request.size_divisible
            if not video or min(drop_nulls(1, *resize_args)) < 1:
                yield request.request_id, (
                    "bad_request" if video else "no_source"
                ), None, None, None
                continue
            height, width = compute_target_size(video.height, video.width, *resize_args)
            is_resized = (height, width) != (video.height, video.width)
            status = "ok" if height and width else "zero_size"
            yield request.request_id, status, width, height, is_resized

    def _file_windows(self):
        for request in self.table("load_requests"):
            video = self.files().get(request.video_path)
            if video and video.frames:
                start = max(drop_nulls(video.start, request.start_time))
                stops = [
                    ts + video.duration
                    for ts in drop_nulls(video.start, request.start_time)
                ]
                stop = min(drop_nulls(*stops, request.end_time))
                yield request, video, start, stop, [
                    frame for frame in video.frames if start <= frame[0] < stop
                ]

    def load_requested_clips(self):
        for request, video, start, stop, frames in self._file_windows():
            if (
                min(
                    drop_nulls(
                        1, request.fps, request.short_side, request.size_divisible
                    )
                )
                <= 0
            ):
                continue
            size = compute_target_size(
                video.height, video.width, request.short_side, request.size_divisible
            )
            samples = (
                resample_at_fps(frames, stop, request.fps) if request.fps else frames
            )
            step = (
                1 / request.fps
                if request.fps
                else (stop - start) / max(len(frames) - 1, 1)
            )
            for index, (_, image) in enumerate(samples if all(size) else ()):
                yield request.request_id, index, start + index * step, *size, to_planar_bytes(
                    resize_image(image, *size)
                )

    def build_clip_model_inputs(self):
        for request, video, _, stop, frames in self._file_windows():
            max_frames = coalesce(request.max_frames, 768)
            factor = coalesce(request.temporal_factor, 1)
            resize_args = request.short_side, request.size_divisible
            if min(drop_nulls(max_frames, factor, request.fps, *resize_args)) <= 0:
                continue
            size = compute_target_size(video.height, video.width, *resize_args)
            samples = subsample_evenly(
                resample_at_fps(frames, stop, request.fps) if request.fps else frames,
                max_frames,
            )
            padded = samples + samples[-1:] * (-len(samples) % factor)
            for index, (ts, image) in enumerate(padded if min(size) > 1 else ()):
                vectors = list(
                    self.encode(resize_image(image, *size), "video_embedding").values()
                )
                yield request.request_id, index, ts, index >= len(
                    samples
                ), *size, vectors

    def embed_requested_clips(self):
        for request, _, _, stop, frames in self._file_windows():
            samples = resample_at_fps(frames, stop, 1)
            vectors = [
                vector
                for _, image in samples
                for vector in self.encode(image, "video_embedding").values()
            ]
            if vectors:
                yield request.request_id, request.video_path, len(samples), mean(
                    vectors
                )
