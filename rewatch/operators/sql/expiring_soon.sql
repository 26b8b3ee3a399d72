SELECT video_id, name, description, duration_min, origin_country, multi_language, expires_at FROM videos
WHERE expires_at > TIMESTAMP '2025-07-01 00:00:00' AND expires_at <= TIMESTAMP '2025-07-04 00:00:00'
ORDER BY expires_at, video_id
