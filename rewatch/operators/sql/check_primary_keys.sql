SELECT 'categories' AS table_name, 'primary_key_null' AS rule, concat_ws('|', coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM categories WHERE category_id IS NULL GROUP BY 3
UNION ALL
SELECT 'categories', 'primary_key_repeat', concat_ws('|', coalesce(CAST(category_id AS VARCHAR), '')), COUNT(*) FROM categories WHERE NOT (category_id IS NULL) GROUP BY category_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'primary_key_null' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE user_id IS NULL GROUP BY 3
UNION ALL
SELECT 'users', 'primary_key_repeat', concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')), COUNT(*) FROM users WHERE NOT (user_id IS NULL) GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'videos' AS table_name, 'primary_key_null' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE video_id IS NULL GROUP BY 3
UNION ALL
SELECT 'videos', 'primary_key_repeat', concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')), COUNT(*) FROM videos WHERE NOT (video_id IS NULL) GROUP BY video_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'archived_titles' AS table_name, 'primary_key_null' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE archive_id IS NULL GROUP BY 3
UNION ALL
SELECT 'archived_titles', 'primary_key_repeat', concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')), COUNT(*) FROM archived_titles WHERE NOT (archive_id IS NULL) GROUP BY archive_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shows' AS table_name, 'primary_key_null' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM shows WHERE show_id IS NULL GROUP BY 3
UNION ALL
SELECT 'shows', 'primary_key_repeat', concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')), COUNT(*) FROM shows WHERE NOT (show_id IS NULL) GROUP BY show_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'viewings' AS table_name, 'primary_key_null' AS rule, concat_ws('|', coalesce(CAST(viewing_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM viewings WHERE viewing_id IS NULL GROUP BY 3
UNION ALL
SELECT 'viewings', 'primary_key_repeat', concat_ws('|', coalesce(CAST(viewing_id AS VARCHAR), '')), COUNT(*) FROM viewings WHERE NOT (viewing_id IS NULL) GROUP BY viewing_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'user_categories' AS table_name, 'primary_key_null' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM user_categories WHERE user_id IS NULL OR category_id IS NULL GROUP BY 3
UNION ALL
SELECT 'user_categories', 'primary_key_repeat', concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')), COUNT(*) FROM user_categories WHERE NOT (user_id IS NULL OR category_id IS NULL) GROUP BY user_id, category_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'subscriptions' AS table_name, 'primary_key_null' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM subscriptions WHERE user_id IS NULL OR show_id IS NULL GROUP BY 3
UNION ALL
SELECT 'subscriptions', 'primary_key_repeat', concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(show_id AS VARCHAR), '')), COUNT(*) FROM subscriptions WHERE NOT (user_id IS NULL OR show_id IS NULL) GROUP BY user_id, show_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'show_categories' AS table_name, 'primary_key_null' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_categories WHERE show_id IS NULL OR category_id IS NULL GROUP BY 3
UNION ALL
SELECT 'show_categories', 'primary_key_repeat', concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')), COUNT(*) FROM show_categories WHERE NOT (show_id IS NULL OR category_id IS NULL) GROUP BY show_id, category_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'videos,archived_titles', 'shared_title_id', CAST(video_id AS VARCHAR), 2::BIGINT FROM (SELECT DISTINCT video_id FROM videos WHERE video_id IN (SELECT archive_id FROM archived_titles))
