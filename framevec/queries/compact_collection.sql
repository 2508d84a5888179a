SELECT *, count(*) OVER place - 1 AS n_dropped
FROM stored_patches
WINDOW place AS (PARTITION BY video_path, frame_id, row_idx, col_idx)
QUALIFY id = max(id) OVER place
