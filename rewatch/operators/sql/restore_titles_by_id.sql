WITH candidates AS (
  SELECT archive_id AS title_id, released_at, expires_at FROM archived_titles
  WHERE released_at <= TIMESTAMP '2025-07-01 00:00:00'
),
decided AS (
  SELECT title_id,
         CASE WHEN NOT coalesce(released_at <= TIMESTAMP '2025-07-01 00:00:00'
                                AND TIMESTAMP '2025-07-01 00:00:00' < expires_at
                                AND expires_at > released_at + INTERVAL 7 DAY, false) THEN 'refused'
              WHEN title_id IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL) THEN 'refused_id_clash'
              ELSE 'restored' END AS action
  FROM candidates
),
links AS (
  SELECT archive_id AS title_id, count(*) AS n FROM (
    SELECT archive_id FROM viewings UNION ALL SELECT archive_id FROM show_episodes
    UNION ALL SELECT archive_id FROM favourites UNION ALL SELECT archive_id FROM video_categories
  ) WHERE archive_id IS NOT NULL GROUP BY archive_id
)
SELECT d.title_id, d.action, CASE WHEN d.action = 'refused' THEN -20107 END::INTEGER AS error_code,
       CASE WHEN d.action = 'restored' THEN coalesce(l.n, 0) ELSE 0 END::BIGINT AS links_repointed
FROM decided d LEFT JOIN links l ON d.title_id = l.title_id
