WITH patches AS (
    SELECT * FROM stored_patches
    QUALIFY id = max(id) OVER (PARTITION BY video_path, frame_id, row_idx, col_idx)
),
means AS (
    SELECT video_path, frame_id, i, count(*) AS n_patches, avg(x) AS x
    FROM (SELECT *, unnest(embeddings) AS x, generate_subscripts(embeddings, 1) AS i FROM patches)
    GROUP BY video_path, frame_id, i
)
SELECT video_path, frame_id, n_patches, list(x::FLOAT ORDER BY i) AS frame_embeddings
FROM means GROUP BY ALL
