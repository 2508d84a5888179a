WITH attempts AS (
    SELECT run_id, phase, video_path,
        CASE WHEN bool_or(event_kind = 'error') THEN 'failed'
             WHEN bool_or(event_kind = 'finish') THEN 'ok' ELSE 'open' END AS status
    FROM run_events WHERE video_path IS NOT NULL GROUP BY run_id, phase, video_path
)
SELECT phase, video_path, count(*) AS n_failures, min(run_id) AS first_run, max(run_id) AS last_run
FROM attempts AS failure
WHERE status = 'failed' AND NOT EXISTS (
    FROM attempts AS later
    WHERE later.phase = failure.phase AND later.video_path = failure.video_path
        AND later.run_id > failure.run_id AND later.status = 'ok'
)
GROUP BY phase, video_path HAVING count(*) >= 2
