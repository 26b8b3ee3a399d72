SELECT 'categories' AS table_name, 'length:name' AS rule, concat_ws('|', coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM categories WHERE length(name) > 128
UNION ALL
SELECT 'users' AS table_name, 'length:login' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM users WHERE length(login) > 128
UNION ALL
SELECT 'users' AS table_name, 'length:password' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM users WHERE length(password) > 255
UNION ALL
SELECT 'users' AS table_name, 'length:last_name' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM users WHERE length(last_name) > 128
UNION ALL
SELECT 'users' AS table_name, 'length:first_name' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM users WHERE length(first_name) > 128
UNION ALL
SELECT 'users' AS table_name, 'length:email' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM users WHERE length(email) > 255
UNION ALL
SELECT 'users' AS table_name, 'length:newsletter' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM users WHERE length(newsletter) > 1
UNION ALL
SELECT 'users' AS table_name, 'length:country' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM users WHERE length(country) > 128
UNION ALL
SELECT 'videos' AS table_name, 'length:name' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM videos WHERE length(name) > 255
UNION ALL
SELECT 'videos' AS table_name, 'length:description' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM videos WHERE length(description) > 512
UNION ALL
SELECT 'videos' AS table_name, 'length:origin_country' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM videos WHERE length(origin_country) > 128
UNION ALL
SELECT 'videos' AS table_name, 'length:multi_language' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM videos WHERE length(multi_language) > 1
UNION ALL
SELECT 'videos' AS table_name, 'length:video_type' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM videos WHERE length(video_type) > 8
UNION ALL
SELECT 'archived_titles' AS table_name, 'length:name' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM archived_titles WHERE length(name) > 255
UNION ALL
SELECT 'archived_titles' AS table_name, 'length:description' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM archived_titles WHERE length(description) > 512
UNION ALL
SELECT 'archived_titles' AS table_name, 'length:origin_country' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM archived_titles WHERE length(origin_country) > 128
UNION ALL
SELECT 'archived_titles' AS table_name, 'length:multi_language' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM archived_titles WHERE length(multi_language) > 1
UNION ALL
SELECT 'archived_titles' AS table_name, 'length:video_type' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM archived_titles WHERE length(video_type) > 8
UNION ALL
SELECT 'shows' AS table_name, 'length:name' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM shows WHERE length(name) > 255
UNION ALL
SELECT 'shows' AS table_name, 'length:description' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM shows WHERE length(description) > 512
UNION ALL
SELECT 'shows' AS table_name, 'length:origin_country' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM shows WHERE length(origin_country) > 128
UNION ALL
SELECT 'shows' AS table_name, 'length:multi_language' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM shows WHERE length(multi_language) > 1
UNION ALL
SELECT 'shows' AS table_name, 'length:status' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM shows WHERE length(status) > 8
