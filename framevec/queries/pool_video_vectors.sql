WITH frames AS (
    SELECT * FROM stored_frames QUALIFY id = max(id) OVER (PARTITION BY video_path, frame_id)
),
elements AS (
    SELECT video_path, unnest(frame_embeddings) AS x, generate_subscripts(frame_embeddings, 1) AS i
    FROM frames
),
means AS (
    SELECT video_path, i, count(*) AS n_frames, avg(x) AS x FROM elements GROUP BY video_path, i
)
SELECT video_path, n_frames, list(x::FLOAT ORDER BY i) AS video_embeddings FROM means GROUP BY ALL
