WITH frames AS (
    SELECT video_path, frame_id, frame_embeddings::DOUBLE[] AS vector
    FROM stored_frames QUALIFY id = max(id) OVER (PARTITION BY video_path, frame_id)
),
neighbours AS (
    SELECT *, lag(vector, 1, vector) OVER (PARTITION BY video_path ORDER BY frame_id) AS previous
    FROM frames WHERE list_dot_product(vector, vector) > 0
),
numbered AS (
    SELECT *, count(*) FILTER (list_cosine_similarity(vector, previous) < 0.95)
        OVER (PARTITION BY video_path ORDER BY frame_id)::INT AS scene_no
    FROM neighbours
),
elements AS (
    SELECT video_path, scene_no, frame_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS i
    FROM numbered
),
means AS (
    SELECT video_path, scene_no, i, min(frame_id) AS first_frame, max(frame_id) AS last_frame,
        count(*) AS n_frames, avg(x) AS x
    FROM elements GROUP BY ALL
)
SELECT video_path, scene_no, first_frame, last_frame, n_frames,
    list(x::FLOAT ORDER BY i) AS scene_embeddings
FROM means GROUP BY ALL
