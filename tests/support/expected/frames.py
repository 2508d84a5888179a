from __future__ import annotations

import math
from bisect import bisect_left
from functools import cache
from types import SimpleNamespace as Record

from tests.support.plain import (
    to_image_array,
    resample_at_fps,
    cells,
    coalesce,
    group_by,
    normalize_pixels,
    compute_target_size,
    to_planar_bytes,
    drop_nulls,
    resize_image,
    to_square_image,
    subsample_evenly,
)


class FrameJobsReference:
    """Reference implementations of the jobs that process decoded frames."""

    @cache
    def recordings(self) -> dict[str, list[Record]]:
        frames = (
            frame
            for frame in self.distinct("source_frames", "video_path", "frame_no")
            if frame.ts is not None
        )
        return dict(
            group_by(
                sorted(frames, key=lambda f: (f.ts, f.frame_no)), lambda f: f.video_path
            )
        )

    def pictures(self):
        for frame in self.distinct("source_frames", "video_path", "frame_no"):
            image = to_image_array(frame.pixels, frame.height, frame.width)
            if image is not None:
                yield (frame.video_path, frame.frame_no), image

    def _window(self, request: Record) -> list[Record]:
        frames = self.recordings().get(request.video_path, [])
        bounds = coalesce(request.start_time, -math.inf), coalesce(
            request.end_time, math.inf
        )
        low, high = (bisect_left(frames, bound, key=lambda f: f.ts) for bound in bounds)
        return frames[low:high]

    def trim_frames(self):
        for request in self.table("load_requests"):
            for index, f in enumerate(self._window(request)):
                yield request.request_id, index, f.video_path, f.frame_no, f.ts, f.pixels

    def resample_frames(self, fps: float = 1):
        for path, frames in self.recordings().items():
            end = max(f.ts + coalesce(f.shown_for, 0) for f in frames)
            for index, (_, f) in enumerate(
                resample_at_fps([(f.ts, f) for f in frames], end, fps)
            ):
                yield path, index, frames[
                    0
                ].ts + index / fps, f.frame_no, f.ts, f.pixels

    def cap_frames(self):
        for request in self.table("load_requests"):
            max_frames = coalesce(request.max_frames, 768)
            frames = self.recordings().get(request.video_path, [])
            for index, f in enumerate(
                subsample_evenly(frames, max_frames) if max_frames > 0 else ()
            ):
                yield request.request_id, index, f.video_path, f.frame_no, f.ts

    def pad_frames(self):
        for path, frames in self.recordings().items():
            for index, frame in enumerate(frames):
                yield path, index, frame.frame_no, frame.ts, False, frame.pixels
            for step in range(1, -len(frames) % 4 + 1):
                ts = frame.ts + step * coalesce(frame.shown_for, 1)
                yield path, index + step, frame.frame_no, ts, True, frame.pixels

    def select_clip_frames(self):
        for request in self.table("load_requests"):
            max_frames, factor = coalesce(request.max_frames, 768), coalesce(
                request.temporal_factor, 1
            )
            frames = self._window(request)
            if not frames or min(max_frames, factor, coalesce(request.fps, 1)) <= 0:
                continue
            if request.fps:
                end = max(f.ts + coalesce(f.shown_for, 0) for f in frames)
                stop = min(drop_nulls(end, request.end_time))
                frames = [
                    f
                    for _, f in resample_at_fps(
                        [(f.ts, f) for f in frames], stop, request.fps
                    )
                ]
            outputs = [
                (f.frame_no, False) for f in subsample_evenly(frames, max_frames)
            ]
            while len(outputs) % factor:
                outputs.append((outputs[-1][0], True))
            yield from (
                (request.request_id, index, *row) for index, row in enumerate(outputs)
            )

    def resize_frames(self):
        for key, image in self.pictures():
            size = compute_target_size(*image.shape[:2], 6, 2)
            yield *key, *size, tuple(size) != image.shape[:2], resize_image(
                image, *size
            ).tobytes()

    def patchify_frames(self):
        for key, image in self.pictures():
            if patches := [normalize_pixels(patch) for patch in cells(image).values()]:
                yield *key, image.shape[0] // 2, image.shape[1] // 2, patches

    def preprocess_square_frames(self):
        return (
            (*key, normalize_pixels(to_planar_bytes(to_square_image(image))))
            for key, image in self.pictures()
        )

    def embed_frame_table(
        self, feature: str = "video_embedding", model: str = "grid32"
    ):
        for key, image in self.pictures():
            yield from (
                (*key, *pos, vector)
                for pos, vector in self.encode(image, feature, model).items()
            )

    def embed_frame_tokens(self):
        return self.embed_frame_table("token_embedding", "token16")

    def embed_frame_pooler(self):
        return self.embed_frame_table("pooler_output", "token16")

    def frames_to_channels_first(self):
        return (
            (*key, *image.shape[:2], to_planar_bytes(image))
            for key, image in self.pictures()
        )

    def stream_embed_live_frames(self):
        valid_images = {
            key: image for key, image in self.pictures() if min(image.shape[:2]) > 1
        }
        for path, frames in self.recordings().items():
            latest_by_second = {
                math.floor(f.ts): f.frame_no
                for f in frames
                if (path, f.frame_no) in valid_images
            }
            for second, frame_no in latest_by_second.items():
                yield path, second, frame_no, self.encode(
                    valid_images[path, frame_no], "video_embedding_pooling"
                )[()]
