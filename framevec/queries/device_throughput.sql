WITH attempts AS (
    SELECT run_id, phase, video_path,
        CASE WHEN bool_or(event_kind = 'error') THEN 'failed'
             WHEN bool_or(event_kind = 'finish') THEN 'ok' ELSE 'open' END AS status,
        min(logged_at) FILTER (event_kind = 'start') AS began_at,
        max(logged_at) FILTER (event_kind = 'finish') AS ended_at,
        max(n_items) FILTER (event_kind = 'loaded') AS n_frames,
        first(device ORDER BY logged_at, event_id) FILTER (event_kind = 'start') AS device
    FROM run_events WHERE video_path IS NOT NULL GROUP BY run_id, phase, video_path
),
totals AS (
    SELECT phase, device, count(*) AS n_attempts, sum(n_frames)::BIGINT AS n_frames,
        sum(epoch_us(ended_at) - epoch_us(began_at))::DOUBLE / 1e6 AS busy_seconds
    FROM attempts
    WHERE status = 'ok' AND n_frames IS NOT NULL AND ended_at > began_at AND device IS NOT NULL
    GROUP BY phase, device
)
SELECT *, n_frames / busy_seconds AS frames_per_second FROM totals
