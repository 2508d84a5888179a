WITH attempts AS (
    SELECT run_id, phase, video_path,
        CASE WHEN bool_or(event_kind = 'error') THEN 'failed'
             WHEN bool_or(event_kind = 'finish') THEN 'ok' ELSE 'open' END AS status,
        max(n_items) FILTER (event_kind = 'loaded') AS n_frames
    FROM run_events WHERE video_path IS NOT NULL GROUP BY run_id, phase, video_path
),
logged AS (
    SELECT phase, video_path, run_id, n_frames AS logged_frames
    FROM attempts WHERE status = 'ok' AND phase IN (0, 1)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY phase, video_path)
),
stored AS (
    SELECT 0 AS phase, video_path, count(DISTINCT frame_id) AS n FROM stored_frames GROUP BY 2
    UNION ALL
    SELECT 1, video_path, count(DISTINCT frame_id) FROM stored_patches GROUP BY 2
)
SELECT phase, video_path, logged_frames, coalesce(n, 0) AS frames_in_store,
    CASE WHEN run_id IS NULL THEN 'unfinished'
         WHEN logged_frames IS NULL THEN 'unknown'
         WHEN frames_in_store < logged_frames THEN 'short'
         WHEN frames_in_store > logged_frames THEN 'surplus'
         ELSE 'match' END AS verdict
FROM logged FULL JOIN stored USING (phase, video_path)
