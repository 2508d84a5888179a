WITH attempts AS (
    SELECT run_id, phase, video_path,
        min(logged_at) FILTER (event_kind = 'start') AS began_at,
        max(logged_at) FILTER (event_kind = 'finish') AS ended_at
    FROM run_events WHERE video_path IS NOT NULL GROUP BY run_id, phase, video_path
)
SELECT * FROM attempts
WHERE began_at IS NOT NULL AND coalesce(epoch_us(ended_at) - epoch_us(began_at) > 300e6, true)
