WITH candidates AS (
  SELECT archive_id AS title_id, released_at, expires_at FROM archived_titles
  WHERE released_at <= TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00' < expires_at
),
decided AS (
  SELECT title_id,
         CASE WHEN expires_at <= released_at + INTERVAL 7 DAY THEN 'refused'
              WHEN title_id IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL) THEN 'refused_id_clash'
              ELSE 'moved' END AS action
  FROM candidates
)
SELECT 'archived_titles' AS table_name, title_id, action,
       CASE WHEN action = 'refused' THEN -20107 END::INTEGER AS error_code, 0::BIGINT AS row_count
FROM decided WHERE action <> 'moved'
UNION ALL
SELECT 'archived_titles', title_id, 'deleted', NULL, 1 FROM decided WHERE action = 'moved'
UNION ALL
SELECT 'videos', title_id, 'inserted', NULL, 1 FROM decided WHERE action = 'moved'
UNION ALL
SELECT 'viewings', archive_id, 'repointed', NULL, count(*)::BIGINT FROM viewings WHERE archive_id IN (SELECT title_id FROM decided WHERE action = 'moved') GROUP BY archive_id
UNION ALL
SELECT 'show_episodes', archive_id, 'repointed', NULL, count(*)::BIGINT FROM show_episodes WHERE archive_id IN (SELECT title_id FROM decided WHERE action = 'moved') GROUP BY archive_id
UNION ALL
SELECT 'favourites', archive_id, 'repointed', NULL, count(*)::BIGINT FROM favourites WHERE archive_id IN (SELECT title_id FROM decided WHERE action = 'moved') GROUP BY archive_id
UNION ALL
SELECT 'video_categories', archive_id, 'repointed', NULL, count(*)::BIGINT FROM video_categories WHERE archive_id IN (SELECT title_id FROM decided WHERE action = 'moved') GROUP BY archive_id
