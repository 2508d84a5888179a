WITH timed AS (SELECT DISTINCT * FROM source_frames WHERE ts IS NOT NULL),
seconds AS (
    SELECT video_path, min(ts) AS origin,
        unnest(range(floor(min(ts))::BIGINT, floor(max(ts + coalesce(shown_for, 0)))::BIGINT)) AS k
    FROM timed GROUP BY video_path
)
SELECT video_path, k - floor(origin)::BIGINT AS frame_id, origin + frame_id AS ts,
    frame_no, timed.ts AS source_ts, pixels
FROM seconds JOIN timed USING (video_path)
WHERE timed.ts < k + 1
QUALIFY row_number() OVER (PARTITION BY video_path, k ORDER BY timed.ts DESC, frame_no DESC) = 1
