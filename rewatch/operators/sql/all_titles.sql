SELECT video_id AS id, name, description, duration_min, released_at, expires_at, origin_country, multi_language, video_type, 'DISPONIBLE' AS status FROM videos
UNION ALL
SELECT archive_id, name, description, duration_min, released_at, expires_at, origin_country, multi_language, video_type, 'INDISPONIBLE' FROM archived_titles
