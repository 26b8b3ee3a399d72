SELECT 'viewings' AS table_name, 'exclusive_refs' AS rule, concat_ws('|', coalesce(CAST(viewing_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM viewings WHERE (video_id IS NULL) = (archive_id IS NULL) GROUP BY 3
UNION ALL
SELECT 'show_episodes' AS table_name, 'exclusive_refs' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_episodes WHERE (video_id IS NULL) = (archive_id IS NULL) GROUP BY 3
UNION ALL
SELECT 'favourites' AS table_name, 'exclusive_refs' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM favourites WHERE (video_id IS NULL) = (archive_id IS NULL) GROUP BY 3
UNION ALL
SELECT 'video_categories' AS table_name, 'exclusive_refs' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM video_categories WHERE (video_id IS NULL) = (archive_id IS NULL) GROUP BY 3
