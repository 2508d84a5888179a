from __future__ import annotations

import numpy as np

from tests.support.plain import to_image_array, cosine, is_valid_vector


class SearchJobsReference:
    """Reference implementations of the similarity search jobs."""

    def vector_searches(self) -> list[tuple[int, list[float], str | None]]:
        return [
            (request.search_id, request.query_vector, request.path_prefix)
            for request in self.table("search_requests")
            if is_valid_vector(request.query_vector, 32) and any(request.query_vector)
        ]

    @staticmethod
    def _top_ten(searches, candidates: dict[tuple, list], one_per_video: bool):
        for search_id, query, prefix in searches:
            eligible = (
                c
                for c in candidates.items()
                if any(c[1]) and c[0][0].startswith(prefix or "")
            )
            hits = {}
            for neg_score, key in sorted(
                (-cosine(query, vector), key) for key, vector in eligible
            ):
                hits.setdefault(key[0] if one_per_video else key, (*key, -neg_score))
            yield from (
                (search_id, rank, *hit)
                for rank, hit in zip(range(1, 11), hits.values())
            )

    def stored_vectors(self, table_name: str) -> dict[tuple, list[float]]:
        return {key: row.vector for key, row in self.current(table_name).items()}

    def search_frames(self):
        return self._top_ten(
            self.vector_searches(), self.stored_vectors("stored_frames"), False
        )

    def search_videos_by_patch(self):
        return self._top_ten(
            self.vector_searches(), self.stored_vectors("stored_patches"), True
        )

    def search_by_image(self):
        def embed_pooled(image: np.ndarray | None) -> list[float]:
            encoded = (
                {} if image is None else self.encode(image, "video_embedding_pooling")
            )
            return encoded.get((), [])

        searches = [
            (row.search_id, vector, row.path_prefix)
            for row in self.table("search_requests")
            if any(
                vector := embed_pooled(
                    to_image_array(row.pixels, row.height, row.width)
                )
            )
        ]
        return self._top_ten(
            searches,
            {
                (path, frame_id): embed_pooled(image)
                for path, frame_id, image in self.samples()
            },
            True,
        )
