WITH messages AS (
    SELECT DISTINCT ON (message_id) message_id, video_path,
        feature_value.hidden_states AS states, flatten(states) AS own
    FROM feature_messages WHERE feature_name = 'token_embedding' AND strlen(video_path) <= 512
),
frames AS (
    SELECT message_id, video_path, generate_subscripts(states, 1) - 1 AS i, unnest(states) AS tokens
    FROM messages
    WHERE len(states) <= 32768 AND len([f FOR f IN states IF len(f) = len(states[1])]) = len(states)
        AND len([v FOR v IN own IF len(v) = 16 AND len([x FOR x IN v IF isfinite(x)]) = 16])
            = len(own)
)
SELECT message_id, video_path, i::SMALLINT AS frame_id,
    (generate_subscripts(tokens, 1) - 1)::INT AS patch_id, unnest(tokens) AS embeddings
FROM frames
