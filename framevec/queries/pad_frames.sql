WITH timed AS (SELECT DISTINCT * FROM source_frames WHERE ts IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY video_path ORDER BY ts, frame_no) AS place,
        count(*) OVER (PARTITION BY video_path) AS n
    FROM timed
),
repeated AS (
    SELECT *, unnest(range(if(place = n, 1 + (4 - n % 4) % 4, 1))) AS step FROM numbered
)
SELECT video_path, place - 1 + step AS frame_id, frame_no,
    ts + step * coalesce(shown_for, 1) AS ts, step > 0 AS is_padding, pixels
FROM repeated
