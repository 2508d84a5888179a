WITH messages AS (
    SELECT DISTINCT ON (message_id) message_id, video_path, feature_name, feature_value.*,
        feature_name = 'video_embedding' AS is_patch,
        if(is_patch, feature_value.embeddings, feature_value.frame_embeddings) AS own
    FROM feature_messages
),
checked AS (
    SELECT *, CASE
        WHEN feature_name NOT IN ('video_embedding', 'video_embedding_pooling') THEN 'undeclared'
        WHEN video_path IS NULL OR strlen(video_path) > 512 THEN 'bad_path'
        WHEN own IS NULL THEN 'no_value'
        WHEN if(is_patch, frame_id BETWEEN 0 AND 32767, len(own) <= 32768) IS NOT TRUE
            THEN 'bad_frame'
        WHEN is_patch AND (grid_rows BETWEEN 1 AND 32767 AND grid_cols BETWEEN 1 AND 32767
            AND grid_rows::BIGINT * grid_cols = len(own)) IS NOT TRUE THEN 'bad_grid'
        WHEN len([v FOR v IN own IF len(v) = 32 AND len([x FOR x IN v IF isfinite(x)]) = 32])
            < len(own) THEN 'bad_vector'
        ELSE 'written' END AS status
    FROM messages
)
SELECT message_id, video_path, feature_name || '_collection' AS collection, status,
    if(status = 'written', len(own), 0) AS n_rows
FROM checked
