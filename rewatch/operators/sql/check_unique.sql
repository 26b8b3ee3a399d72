SELECT 'users' AS table_name, 'unique:email' AS rule, row_key, violation_count FROM (SELECT concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) OVER (PARTITION BY email) AS violation_count FROM users WHERE email IS NOT NULL) WHERE violation_count > 1
UNION ALL
SELECT 'users' AS table_name, 'unique:login_password' AS rule, row_key, violation_count FROM (SELECT concat_ws('|', coalesce(CAST(user_id AS VARCHAR), '')) AS row_key, COUNT(*) OVER (PARTITION BY login, password) AS violation_count FROM users WHERE login IS NOT NULL AND password IS NOT NULL) WHERE violation_count > 1
UNION ALL
SELECT 'archived_titles' AS table_name, 'unique:name' AS rule, row_key, violation_count FROM (SELECT concat_ws('|', coalesce(CAST(archive_id AS VARCHAR), '')) AS row_key, COUNT(*) OVER (PARTITION BY name) AS violation_count FROM archived_titles WHERE name IS NOT NULL) WHERE violation_count > 1
