from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby
from types import SimpleNamespace as Record

import numpy as np

from tests.support.plain import (
    PATCH_COLLECTION,
    POOLED_COLLECTION,
    cosine,
    coalesce,
    group_by,
    mean,
)


class StoredJobsReference:
    """Reference implementations of the jobs that process stored collections."""

    @cache
    def places(self, table_name: str) -> dict[tuple, list[Record]]:
        """Group rows by natural key (all columns except the ID and vector), oldest first."""
        rows_by_key = defaultdict(list)
        for row in sorted(self.table(table_name), key=lambda r: r.id):
            row_id, *key, vector = vars(row).values()
            rows_by_key[tuple(key)].append(
                Record(id=row_id, place=tuple(key), vector=vector)
            )
        return dict(rows_by_key)

    @cache
    def current(self, table_name: str) -> dict[tuple, Record]:
        return {key: rows[-1] for key, rows in self.places(table_name).items()}

    def _by_prefix(
        self, table_name: str, prefix_length: int
    ) -> dict[tuple, list[Record]]:
        return group_by(
            self.current(table_name).values(), lambda r: r.place[:prefix_length]
        )

    def preview_collections(self):
        for row in sorted(self.table("stored_patches"), key=lambda r: r.id)[:10]:
            yield "video_embedding", *vars(row).values()
        for frame in sorted(self.table("stored_frames"), key=lambda r: r.id)[:10]:
            key = frame.video_path, frame.frame_id, None, None
            yield "video_embedding_pooling", frame.id, *key, frame.frame_embeddings

    def export_vector_batches(self):
        return (vars(row).values() for row in self.table("stored_patches"))

    def read_finished_features(self):
        finished_paths = {attempt.video_path for attempt in self.ok_attempts(1)}
        return (
            (row.id, *key, row.vector)
            for key, row in self.current("stored_patches").items()
            if key[0] in finished_paths
        )

    def stream_pool_patches(self):
        for frame_key, rows in self._by_prefix("stored_patches", 2).items():
            yield *frame_key, len(rows), max(r.id for r in rows), mean(
                [r.vector for r in rows]
            )

    def mean_pool_patches(self):
        return ((*row[:3], row[4]) for row in self.stream_pool_patches())

    def pool_video_vectors(self):
        for video_key, rows in self._by_prefix("stored_frames", 1).items():
            yield *video_key, len(rows), mean([r.vector for r in rows])

    def assemble_patch_grids(self):
        for frame_key, rows in self._by_prefix("stored_patches", 2).items():
            vectors = {r.place[2:]: r.vector for r in rows}
            height, width = (max(indices) + 1 for indices in zip(*vectors))
            grid = [vectors.get(divmod(i, width)) for i in range(height * width)]
            yield *frame_key, height, width, grid.count(None), grid

    def merge_patch_blocks(self):
        patches = self.current("stored_patches").values()
        blocks = group_by(
            patches, lambda r: (*r.place[:2], r.place[2] // 2, r.place[3] // 2)
        )
        return (
            (*key, len(rows), mean([r.vector for r in rows]))
            for key, rows in blocks.items()
        )

    def segment_video_scenes(self):
        for video_key, rows in self._by_prefix("stored_frames", 1).items():
            scenes = []
            for row in sorted(
                (r for r in rows if any(r.vector)), key=lambda r: r.place
            ):
                if not scenes or cosine(scenes[-1][-1].vector, row.vector) < 0.95:
                    scenes.append([])
                scenes[-1].append(row)
            for index, scene in enumerate(scenes):
                span = scene[0].place[1], scene[-1].place[1], len(scene)
                yield *video_key, index, *span, mean([r.vector for r in scene])

    def fetch_clip_features(self):
        rows_by_video = self._by_prefix("stored_frames", 1)
        for request in self.table("load_requests"):
            low, high = coalesce(request.start_time, -math.inf), coalesce(
                request.end_time, math.inf
            )
            rows = rows_by_video.get((request.video_path,), [])
            frames = sorted(
                (r.place[1], r.vector) for r in rows if low <= r.place[1] < high
            )
            yield request.request_id, len(frames), [f[0] for f in frames], [
                f[1] for f in frames
            ]

    def compact_collection(self):
        for key, rows in self.places("stored_patches").items():
            yield rows[-1].id, *key, rows[-1].vector, len(rows) - 1

    def purge_removed_videos(self):
        for collection, table_name in (
            (PATCH_COLLECTION, "stored_patches"),
            (POOLED_COLLECTION, "stored_frames"),
        ):
            for path, count in Counter(
                r.video_path for r in self.table(table_name)
            ).items():
                yield collection, path, count, count if path in self.files() else 0

    def backfill_pooled_features(self):
        stored = self.current("stored_frames")
        yield from ((*key, row.vector, False) for key, row in stored.items())
        yield from (
            (*row[:2], row[3], True)
            for row in self.mean_pool_patches()
            if row[:2] not in stored
        )

    def find_missing_patches(self):
        for (path,), rows in self._by_prefix("stored_patches", 1).items():
            n_frames, height, width = (
                max(r.place[i] for r in rows) + 1 for i in (1, 2, 3)
            )
            counts, n_expected = Counter(r.place[1] for r in rows), height * width
            for is_incomplete, run in groupby(
                range(n_frames), lambda frame: counts[frame] < n_expected
            ):
                if is_incomplete:
                    run = {frame: counts[frame] for frame in run}
                    n_absent = list(run.values()).count(0)
                    yield path, min(run), max(run), n_absent, n_expected * len(
                        run
                    ) - sum(run.values())

    def reconcile_log_with_store(self):
        for phase, table_name in enumerate(("stored_frames", "stored_patches")):
            stored = Counter(path for path, _ in self._by_prefix(table_name, 2))
            logged = {
                attempt.video_path: attempt.n_frames
                for attempt in self.ok_attempts(phase)
            }
            for path in stored.keys() | logged.keys():
                status = "unknown" if path in logged else "unfinished"
                if logged.get(path) is not None:
                    status = ("match", "surplus", "short")[
                        np.sign(stored[path] - logged[path])
                    ]
                yield phase, path, logged.get(path), stored[path], status
