WITH frames AS (
    SELECT * FROM stored_frames QUALIFY id = max(id) OVER (PARTITION BY video_path, frame_id)
),
searches AS MATERIALIZED (
    SELECT * FROM search_requests
    WHERE len(query_vector) = 32 AND len([x FOR x IN query_vector IF isfinite(x)]) = 32
        AND len([x FOR x IN query_vector IF x <> 0]) > 0
),
scored AS (
    SELECT search_id, video_path, frame_id,
        list_dot_product(query_vector::DOUBLE[], frame_embeddings::DOUBLE[]) / (
            sqrt(list_dot_product(query_vector::DOUBLE[], query_vector::DOUBLE[]))
            * sqrt(list_dot_product(frame_embeddings::DOUBLE[], frame_embeddings::DOUBLE[]))
        ) AS score
    FROM searches JOIN frames ON starts_with(video_path, coalesce(path_prefix, ''))
    WHERE len([x FOR x IN frame_embeddings IF x <> 0]) > 0
)
SELECT search_id,
    row_number() OVER (
        PARTITION BY search_id ORDER BY score DESC, video_path, frame_id
    )::INT AS rank,
    video_path, frame_id, score
FROM scored QUALIFY rank <= 10
