SELECT 'categories' AS table_name, 'not_null:category_id' AS rule, concat_ws('|', coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM categories WHERE category_id IS NULL GROUP BY 3
UNION ALL
SELECT 'categories' AS table_name, 'not_null:name' AS rule, concat_ws('|', coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM categories WHERE name IS NULL OR name = '' GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:user_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE user_id IS NULL GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:login' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE login IS NULL OR login = '' GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:password' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE password IS NULL OR password = '' GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:last_name' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE last_name IS NULL OR last_name = '' GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:first_name' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE first_name IS NULL OR first_name = '' GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:birth_date' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE birth_date IS NULL GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:email' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE email IS NULL OR email = '' GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:signed_up_at' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE signed_up_at IS NULL GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:newsletter' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE newsletter IS NULL OR newsletter = '' GROUP BY 3
UNION ALL
SELECT 'users' AS table_name, 'not_null:country' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM users WHERE country IS NULL OR country = '' GROUP BY 3
UNION ALL
SELECT 'videos' AS table_name, 'not_null:video_id' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE video_id IS NULL GROUP BY 3
UNION ALL
SELECT 'videos' AS table_name, 'not_null:name' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE name IS NULL OR name = '' GROUP BY 3
UNION ALL
SELECT 'videos' AS table_name, 'not_null:description' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE description IS NULL OR description = '' GROUP BY 3
UNION ALL
SELECT 'videos' AS table_name, 'not_null:duration_min' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE duration_min IS NULL GROUP BY 3
UNION ALL
SELECT 'videos' AS table_name, 'not_null:released_at' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE released_at IS NULL GROUP BY 3
UNION ALL
SELECT 'videos' AS table_name, 'not_null:expires_at' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE expires_at IS NULL GROUP BY 3
UNION ALL
SELECT 'videos' AS table_name, 'not_null:origin_country' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE origin_country IS NULL OR origin_country = '' GROUP BY 3
UNION ALL
SELECT 'videos' AS table_name, 'not_null:multi_language' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE multi_language IS NULL OR multi_language = '' GROUP BY 3
UNION ALL
SELECT 'videos' AS table_name, 'not_null:video_type' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM videos WHERE video_type IS NULL OR video_type = '' GROUP BY 3
UNION ALL
SELECT 'archived_titles' AS table_name, 'not_null:archive_id' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE archive_id IS NULL GROUP BY 3
UNION ALL
SELECT 'archived_titles' AS table_name, 'not_null:name' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE name IS NULL OR name = '' GROUP BY 3
UNION ALL
SELECT 'archived_titles' AS table_name, 'not_null:description' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE description IS NULL OR description = '' GROUP BY 3
UNION ALL
SELECT 'archived_titles' AS table_name, 'not_null:duration_min' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE duration_min IS NULL GROUP BY 3
UNION ALL
SELECT 'archived_titles' AS table_name, 'not_null:released_at' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE released_at IS NULL GROUP BY 3
UNION ALL
SELECT 'archived_titles' AS table_name, 'not_null:expires_at' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE expires_at IS NULL GROUP BY 3
UNION ALL
SELECT 'archived_titles' AS table_name, 'not_null:origin_country' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE origin_country IS NULL OR origin_country = '' GROUP BY 3
UNION ALL
SELECT 'archived_titles' AS table_name, 'not_null:multi_language' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE multi_language IS NULL OR multi_language = '' GROUP BY 3
UNION ALL
SELECT 'archived_titles' AS table_name, 'not_null:video_type' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM archived_titles WHERE video_type IS NULL OR video_type = '' GROUP BY 3
UNION ALL
SELECT 'shows' AS table_name, 'not_null:show_id' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM shows WHERE show_id IS NULL GROUP BY 3
UNION ALL
SELECT 'shows' AS table_name, 'not_null:name' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM shows WHERE name IS NULL OR name = '' GROUP BY 3
UNION ALL
SELECT 'shows' AS table_name, 'not_null:description' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM shows WHERE description IS NULL OR description = '' GROUP BY 3
UNION ALL
SELECT 'shows' AS table_name, 'not_null:released_at' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM shows WHERE released_at IS NULL GROUP BY 3
UNION ALL
SELECT 'shows' AS table_name, 'not_null:expires_at' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM shows WHERE expires_at IS NULL GROUP BY 3
UNION ALL
SELECT 'shows' AS table_name, 'not_null:origin_country' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM shows WHERE origin_country IS NULL OR origin_country = '' GROUP BY 3
UNION ALL
SELECT 'shows' AS table_name, 'not_null:multi_language' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM shows WHERE multi_language IS NULL OR multi_language = '' GROUP BY 3
UNION ALL
SELECT 'shows' AS table_name, 'not_null:status' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM shows WHERE status IS NULL OR status = '' GROUP BY 3
UNION ALL
SELECT 'show_episodes' AS table_name, 'not_null:show_id' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_episodes WHERE show_id IS NULL GROUP BY 3
UNION ALL
SELECT 'viewings' AS table_name, 'not_null:viewing_id' AS rule, concat_ws('|', coalesce(CAST(viewing_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM viewings WHERE viewing_id IS NULL GROUP BY 3
UNION ALL
SELECT 'user_categories' AS table_name, 'not_null:user_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM user_categories WHERE user_id IS NULL GROUP BY 3
UNION ALL
SELECT 'user_categories' AS table_name, 'not_null:category_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM user_categories WHERE category_id IS NULL GROUP BY 3
UNION ALL
SELECT 'favourites' AS table_name, 'not_null:user_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM favourites WHERE user_id IS NULL GROUP BY 3
UNION ALL
SELECT 'subscriptions' AS table_name, 'not_null:user_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM subscriptions WHERE user_id IS NULL GROUP BY 3
UNION ALL
SELECT 'subscriptions' AS table_name, 'not_null:show_id' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM subscriptions WHERE show_id IS NULL GROUP BY 3
UNION ALL
SELECT 'video_categories' AS table_name, 'not_null:category_id' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM video_categories WHERE category_id IS NULL GROUP BY 3
UNION ALL
SELECT 'show_categories' AS table_name, 'not_null:show_id' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_categories WHERE show_id IS NULL GROUP BY 3
UNION ALL
SELECT 'show_categories' AS table_name, 'not_null:category_id' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_categories WHERE category_id IS NULL GROUP BY 3
