WITH attempts AS (
    SELECT run_id, phase, video_path,
        CASE WHEN bool_or(event_kind = 'error') THEN 'failed'
             WHEN bool_or(event_kind = 'finish') THEN 'ok' ELSE 'open' END AS status,
        min(logged_at) FILTER (event_kind = 'start') AS began_at,
        max(logged_at) FILTER (event_kind = 'finish') AS ended_at,
        max(n_items) FILTER (event_kind = 'loaded') AS n_frames,
        first(detail ORDER BY logged_at, event_id) FILTER (event_kind = 'error') AS error_detail
    FROM run_events WHERE video_path IS NOT NULL GROUP BY run_id, phase, video_path
)
SELECT * FROM attempts
