WITH attempts AS (
    SELECT run_id, phase, video_path,
        CASE WHEN bool_or(event_kind = 'error') THEN 'failed'
             WHEN bool_or(event_kind = 'finish') THEN 'ok' ELSE 'open' END AS status,
        max(n_items) FILTER (event_kind = 'loaded') AS n_frames
    FROM run_events WHERE video_path IS NOT NULL GROUP BY run_id, phase, video_path
),
outcomes AS (
    SELECT run_id, phase,
        count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'failed') AS n_failed,
        count(*) FILTER (status = 'open') AS n_open,
        sum(n_frames) FILTER (status = 'ok') AS frames_ok
    FROM attempts GROUP BY ALL
),
lines AS (
    SELECT run_id, phase,
        sum(n_items) FILTER (event_kind = 'found') AS videos_found,
        count(*) FILTER (event_kind = 'insert_error') AS insert_errors,
        count(*) FILTER (event_kind = 'model_error') AS model_errors
    FROM (SELECT DISTINCT * FROM run_events) GROUP BY ALL
)
SELECT run_id, phase, coalesce(videos_found, 0)::BIGINT AS videos_found,
    coalesce(n_ok, 0) AS n_ok, coalesce(n_failed, 0) AS n_failed, coalesce(n_open, 0) AS n_open,
    coalesce(frames_ok, 0)::BIGINT AS frames_ok, insert_errors, model_errors
FROM lines LEFT JOIN outcomes USING (run_id, phase)
