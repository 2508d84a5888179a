WITH patches AS (
    SELECT * FROM stored_patches
    QUALIFY id = max(id) OVER (PARTITION BY video_path, frame_id, row_idx, col_idx)
),
means AS (
    SELECT video_path, frame_id, (row_idx // 2)::INT AS block_row, (col_idx // 2)::INT AS block_col,
        i, count(*)::INT AS n_patches, avg(x) AS mean
    FROM (SELECT *, unnest(embeddings) AS x, generate_subscripts(embeddings, 1) AS i FROM patches)
    GROUP BY ALL
)
SELECT video_path, frame_id, block_row, block_col, n_patches,
    list(mean::FLOAT ORDER BY i) AS embeddings
FROM means GROUP BY ALL
