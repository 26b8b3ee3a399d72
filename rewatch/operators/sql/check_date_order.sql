SELECT 'videos' AS table_name, 'date_order' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM videos WHERE expires_at <= released_at
UNION ALL
SELECT 'shows' AS table_name, 'date_order' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM shows WHERE expires_at <= released_at
