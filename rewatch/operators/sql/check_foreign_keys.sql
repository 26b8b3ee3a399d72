SELECT 'show_episodes' AS table_name, 'foreign_key:show_id' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_episodes WHERE show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'subscriptions' AS table_name, 'foreign_key:show_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM subscriptions WHERE show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'show_categories' AS table_name, 'foreign_key:show_id' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_categories WHERE show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'viewings' AS table_name, 'foreign_key:user_id' AS rule, concat_ws('|', coalesce(CAST(viewing_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM viewings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'user_categories' AS table_name, 'foreign_key:user_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM user_categories WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'favourites' AS table_name, 'foreign_key:user_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM favourites WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'subscriptions' AS table_name, 'foreign_key:user_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM subscriptions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'user_categories' AS table_name, 'foreign_key:category_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM user_categories WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'video_categories' AS table_name, 'foreign_key:category_id' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM video_categories WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'show_categories' AS table_name, 'foreign_key:category_id' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_categories WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'show_episodes' AS table_name, 'foreign_key:video_id' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_episodes WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'viewings' AS table_name, 'foreign_key:video_id' AS rule, concat_ws('|', coalesce(CAST(viewing_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM viewings WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'favourites' AS table_name, 'foreign_key:video_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM favourites WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'video_categories' AS table_name, 'foreign_key:video_id' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM video_categories WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'show_episodes' AS table_name, 'foreign_key:archive_id' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_episodes WHERE archive_id IS NOT NULL AND archive_id NOT IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'viewings' AS table_name, 'foreign_key:archive_id' AS rule, concat_ws('|', coalesce(CAST(viewing_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM viewings WHERE archive_id IS NOT NULL AND archive_id NOT IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'favourites' AS table_name, 'foreign_key:archive_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM favourites WHERE archive_id IS NOT NULL AND archive_id NOT IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'video_categories' AS table_name, 'foreign_key:archive_id' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM video_categories WHERE archive_id IS NOT NULL AND archive_id NOT IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL) GROUP BY 3
