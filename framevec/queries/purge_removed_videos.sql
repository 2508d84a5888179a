WITH stored AS (
    SELECT 'video_embedding_collection' AS collection, video_path FROM stored_patches
    UNION ALL
    SELECT 'video_embedding_pooling_collection', video_path FROM stored_frames
)
SELECT collection, video_path, count(*) AS rows_before, count(size_bytes) AS rows_after
FROM stored LEFT JOIN video_files USING (video_path)
GROUP BY collection, video_path
