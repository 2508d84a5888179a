WITH timed AS (SELECT DISTINCT * FROM source_frames WHERE ts IS NOT NULL)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY ts, frame_no) - 1 AS frame_id,
    video_path, frame_no, ts, pixels
FROM load_requests JOIN timed USING (video_path)
WHERE coalesce(ts >= start_time, true) AND coalesce(ts < end_time, true)
