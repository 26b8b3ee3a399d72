SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
SELECT 'users' AS table_name, 'unique:email' AS rule, row_key, violation_count FROM (SELECT concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) OVER (PARTITION BY email) AS violation_count FROM users WHERE email IS NOT NULL) WHERE violation_count > 1
UNION ALL
SELECT 'users' AS table_name, 'unique:login_password' AS rule, row_key, violation_count FROM (SELECT concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) OVER (PARTITION BY login, password) AS violation_count FROM users WHERE login IS NOT NULL AND password IS NOT NULL) WHERE violation_count > 1
UNION ALL
SELECT 'archived_titles' AS table_name, 'unique:name' AS rule, row_key, violation_count FROM (SELECT concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) OVER (PARTITION BY name) AS violation_count FROM archived_titles WHERE name IS NOT NULL) WHERE violation_count > 1
)
UNION ALL
SELECT * FROM (
SELECT 'users' AS table_name, 'domain:newsletter' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM users WHERE newsletter IS NOT NULL AND newsletter <> '' AND newsletter NOT IN ('N', 'Y')
UNION ALL
SELECT 'videos' AS table_name, 'domain:multi_language' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM videos WHERE multi_language IS NOT NULL AND multi_language <> '' AND multi_language NOT IN ('N', 'Y')
UNION ALL
SELECT 'videos' AS table_name, 'domain:video_type' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM videos WHERE video_type IS NOT NULL AND video_type <> '' AND video_type NOT IN ('Movie', 'Episode')
UNION ALL
SELECT 'archived_titles' AS table_name, 'domain:multi_language' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM archived_titles WHERE multi_language IS NOT NULL AND multi_language <> '' AND multi_language NOT IN ('N', 'Y')
UNION ALL
SELECT 'archived_titles' AS table_name, 'domain:video_type' AS rule, concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM archived_titles WHERE video_type IS NOT NULL AND video_type <> '' AND video_type NOT IN ('Movie', 'Episode')
UNION ALL
SELECT 'shows' AS table_name, 'domain:multi_language' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM shows WHERE multi_language IS NOT NULL AND multi_language <> '' AND multi_language NOT IN ('N', 'Y')
UNION ALL
SELECT 'shows' AS table_name, 'domain:status' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM shows WHERE status IS NOT NULL AND status <> '' AND status NOT IN ('ACTIVE', 'ARCHIVE')
)
UNION ALL
SELECT * FROM (
SELECT 'videos' AS table_name, 'date_order' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM videos WHERE expires_at <= released_at
UNION ALL
SELECT 'shows' AS table_name, 'date_order' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), '')) AS row_key, 1::BIGINT AS violation_count FROM shows WHERE expires_at <= released_at
)
UNION ALL
SELECT * FROM (
SELECT 'viewings' AS table_name, 'exclusive_refs' AS rule, concat_ws('|', coalesce(CAST(viewing_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM viewings WHERE (video_id IS NULL) = (archive_id IS NULL) GROUP BY 3
UNION ALL
SELECT 'show_episodes' AS table_name, 'exclusive_refs' AS rule, concat_ws('|', coalesce(CAST(show_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM show_episodes WHERE (video_id IS NULL) = (archive_id IS NULL) GROUP BY 3
UNION ALL
SELECT 'favourites' AS table_name, 'exclusive_refs' AS rule, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM favourites WHERE (video_id IS NULL) = (archive_id IS NULL) GROUP BY 3
UNION ALL
SELECT 'video_categories' AS table_name, 'exclusive_refs' AS rule, concat_ws('|', coalesce(CAST(video_id AS VARCHAR), ''), coalesce(CAST(archive_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS row_key, COUNT(*) AS violation_count FROM video_categories WHERE (video_id IS NULL) = (archive_id IS NULL) GROUP BY 3
)
UNION ALL
SELECT * FROM (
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
)
