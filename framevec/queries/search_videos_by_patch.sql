WITH patches AS (
    SELECT * FROM stored_patches
    QUALIFY id = max(id) OVER (PARTITION BY video_path, frame_id, row_idx, col_idx)
),
searches AS MATERIALIZED (
    SELECT * FROM search_requests
    WHERE len(query_vector) = 32 AND len([x FOR x IN query_vector IF isfinite(x)]) = 32
        AND len([x FOR x IN query_vector IF x <> 0]) > 0
),
scored AS (
    SELECT search_id, video_path, frame_id, row_idx, col_idx,
        list_dot_product(query_vector::DOUBLE[], embeddings::DOUBLE[]) / (
            sqrt(list_dot_product(query_vector::DOUBLE[], query_vector::DOUBLE[]))
            * sqrt(list_dot_product(embeddings::DOUBLE[], embeddings::DOUBLE[]))
        ) AS score
    FROM searches JOIN patches ON starts_with(video_path, coalesce(path_prefix, ''))
    WHERE len([x FOR x IN embeddings IF x <> 0]) > 0
),
best AS (
    SELECT * FROM scored QUALIFY row_number() OVER (
        PARTITION BY search_id, video_path ORDER BY score DESC, frame_id, row_idx, col_idx
    ) = 1
)
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY score DESC, video_path)::INT AS rank,
    video_path, frame_id, row_idx, col_idx, score
FROM best QUALIFY rank <= 10
