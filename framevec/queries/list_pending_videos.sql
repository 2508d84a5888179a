WITH attempts AS (
    SELECT run_id, phase, video_path,
        CASE WHEN bool_or(event_kind = 'error') THEN 'failed'
             WHEN bool_or(event_kind = 'finish') THEN 'ok' ELSE 'open' END AS status,
        min(logged_at) FILTER (event_kind = 'start') AS began_at
    FROM run_events WHERE video_path IS NOT NULL GROUP BY run_id, phase, video_path
),
wanted AS (
    SELECT unnest([0, 1]) AS phase, video_path, size_bytes, modified_at
    FROM video_files WHERE right(lower(video_path), 4) IN ('.mp4', '.avi', '.mov', '.mkv')
)
SELECT phase, video_path,
    CASE WHEN count(run_id) = 0 THEN 'new'
         WHEN bool_or(status = 'ok') THEN 'changed' ELSE 'retry' END AS reason,
    count(run_id) AS n_attempts, size_bytes
FROM wanted LEFT JOIN attempts USING (phase, video_path)
GROUP BY phase, video_path, size_bytes
HAVING count(*) FILTER (status = 'ok' AND began_at >= modified_at) = 0
