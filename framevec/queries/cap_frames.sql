WITH timed AS (SELECT DISTINCT * FROM source_frames WHERE ts IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY video_path ORDER BY ts, frame_no) - 1 AS place
    FROM timed
),
outputs AS (
    SELECT request_id, video_path, n, coalesce(max_frames, 768) AS m,
        unnest(range(least(n, m))) AS i
    FROM load_requests
    JOIN (SELECT video_path, count(*) AS n FROM timed GROUP BY video_path) USING (video_path)
),
picks AS (
    SELECT request_id, i, video_path,
        CASE WHEN n <= m OR m = 1 THEN i
             WHEN i = m - 1 THEN n - 1
             ELSE floor(i * ((n - 1) / (m - 1)))::BIGINT END AS place
    FROM outputs
)
SELECT request_id, i::INT AS frame_id, video_path, frame_no, ts
FROM picks JOIN numbered USING (video_path, place)
