SELECT 'categories' AS table_name, count(*)::BIGINT AS row_count FROM categories
UNION ALL
SELECT 'users' AS table_name, count(*)::BIGINT AS row_count FROM users
UNION ALL
SELECT 'videos' AS table_name, count(*)::BIGINT AS row_count FROM videos
UNION ALL
SELECT 'archived_titles' AS table_name, count(*)::BIGINT AS row_count FROM archived_titles
UNION ALL
SELECT 'shows' AS table_name, count(*)::BIGINT AS row_count FROM shows
UNION ALL
SELECT 'show_episodes' AS table_name, count(*)::BIGINT AS row_count FROM show_episodes
UNION ALL
SELECT 'viewings' AS table_name, count(*)::BIGINT AS row_count FROM viewings
UNION ALL
SELECT 'user_categories' AS table_name, count(*)::BIGINT AS row_count FROM user_categories
UNION ALL
SELECT 'favourites' AS table_name, count(*)::BIGINT AS row_count FROM favourites
UNION ALL
SELECT 'subscriptions' AS table_name, count(*)::BIGINT AS row_count FROM subscriptions
UNION ALL
SELECT 'video_categories' AS table_name, count(*)::BIGINT AS row_count FROM video_categories
UNION ALL
SELECT 'show_categories' AS table_name, count(*)::BIGINT AS row_count FROM show_categories
