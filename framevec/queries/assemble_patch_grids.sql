WITH patches AS (
    SELECT * FROM stored_patches
    QUALIFY id = max(id) OVER (PARTITION BY video_path, frame_id, row_idx, col_idx)
),
grids AS (
    SELECT video_path, frame_id,
        max(row_idx)::INT + 1 AS grid_rows, max(col_idx)::INT + 1 AS grid_cols
    FROM patches GROUP BY ALL
),
cells AS (
    SELECT *, i // grid_cols AS row_idx, i % grid_cols AS col_idx
    FROM (SELECT *, unnest(range(grid_rows * grid_cols)) AS i FROM grids)
)
SELECT video_path, frame_id, grid_rows, grid_cols, (count(*) - count(id))::INT AS n_missing,
    list(embeddings ORDER BY i) AS embeddings
FROM cells LEFT JOIN patches USING (video_path, frame_id, row_idx, col_idx)
GROUP BY video_path, frame_id, grid_rows, grid_cols
