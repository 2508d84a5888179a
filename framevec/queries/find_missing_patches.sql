WITH wanted AS (
    SELECT video_path, (max(row_idx)::BIGINT + 1) * (max(col_idx)::BIGINT + 1) AS n_cells,
        unnest(range(max(frame_id)::INT + 1)) AS frame_id
    FROM stored_patches GROUP BY video_path
),
found AS (
    SELECT video_path, frame_id, count(DISTINCT (row_idx, col_idx)) AS n_found
    FROM stored_patches GROUP BY ALL
),
incomplete AS (
    SELECT *, frame_id - row_number() OVER (PARTITION BY video_path ORDER BY frame_id) AS stretch
    FROM wanted LEFT JOIN found USING (video_path, frame_id)
    WHERE coalesce(n_found, 0) < n_cells
)
SELECT video_path, min(frame_id)::INT AS first_frame, max(frame_id)::INT AS last_frame,
    count(*) - count(n_found) AS n_absent_frames,
    sum(n_cells - coalesce(n_found, 0))::BIGINT AS n_missing_cells
FROM incomplete GROUP BY video_path, stretch
