SELECT time_bucket(INTERVAL 10 MINUTE, logged_at) AS interval_start, phase,
    count(*) FILTER (event_kind = 'start') AS n_started,
    count(*) FILTER (event_kind = 'finish') AS n_finished,
    coalesce(sum(n_items) FILTER (event_kind = 'loaded'), 0)::BIGINT AS frames_loaded,
    count(*) FILTER (event_kind IN ('error', 'insert_error', 'model_error')) AS n_errors
FROM (SELECT DISTINCT * FROM run_events) GROUP BY ALL
