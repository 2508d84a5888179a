WITH frames AS (
    SELECT * FROM stored_frames QUALIFY id = max(id) OVER (PARTITION BY video_path, frame_id)
)
SELECT request_id, count(id)::INT AS n_frames,
    coalesce(list(frame_id ORDER BY frame_id) FILTER (id IS NOT NULL), []) AS frame_ids,
    coalesce(list(frame_embeddings ORDER BY frame_id) FILTER (id IS NOT NULL), []) AS vectors
FROM load_requests AS request LEFT JOIN frames
    ON request.video_path = frames.video_path
    AND coalesce(frame_id >= start_time, true) AND coalesce(frame_id < end_time, true)
GROUP BY request_id
