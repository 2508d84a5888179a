(
    SELECT 'video_embedding' AS feature_name, id, video_path, frame_id, row_idx, col_idx,
        embeddings AS vector
    FROM stored_patches ORDER BY id LIMIT 10
) UNION ALL (
    SELECT 'video_embedding_pooling', id, video_path, frame_id, NULL, NULL, frame_embeddings
    FROM stored_frames ORDER BY id LIMIT 10
)
