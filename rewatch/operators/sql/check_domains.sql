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
