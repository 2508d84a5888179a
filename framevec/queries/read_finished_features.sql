WITH patches AS (
    SELECT * FROM stored_patches
    QUALIFY id = max(id) OVER (PARTITION BY video_path, frame_id, row_idx, col_idx)
),
attempts AS (
    SELECT run_id, phase, video_path,
        CASE WHEN bool_or(event_kind = 'error') THEN 'failed'
             WHEN bool_or(event_kind = 'finish') THEN 'ok' ELSE 'open' END AS status
    FROM run_events WHERE video_path IS NOT NULL GROUP BY run_id, phase, video_path
)
SELECT * FROM patches
WHERE video_path IN (SELECT video_path FROM attempts WHERE phase = 1 AND status = 'ok')
