WITH candidates AS (
  SELECT video_id AS title_id, name, expires_at FROM videos WHERE released_at < TIMESTAMP '2025-01-01 00:00:00'
),
flagged AS (
  SELECT c.*,
         coalesce(expires_at > TIMESTAMP '2025-07-01 00:00:00', false) AS unexpired,
         title_id IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL) AS id_clash,
         coalesce(name IN (SELECT name FROM archived_titles WHERE name IS NOT NULL), false) AS name_archived
  FROM candidates c
),
lowest AS (SELECT name, min(title_id) AS lo FROM flagged WHERE NOT unexpired AND NOT id_clash GROUP BY name),
decided AS (
  SELECT f.title_id,
         CASE WHEN f.unexpired THEN 'refused_unexpired'
              WHEN f.id_clash THEN 'refused_id_clash'
              WHEN f.name_archived OR f.title_id <> l.lo THEN 'refused_name_clash'
              ELSE 'archived' END AS action
  FROM flagged f LEFT JOIN lowest l ON f.name = l.name
),
links AS (
  SELECT video_id AS title_id, count(*) AS n FROM (
    SELECT video_id FROM viewings UNION ALL SELECT video_id FROM show_episodes
    UNION ALL SELECT video_id FROM favourites UNION ALL SELECT video_id FROM video_categories
  ) WHERE video_id IS NOT NULL GROUP BY video_id
)
SELECT d.title_id, d.action, CASE WHEN d.action = 'refused_unexpired' THEN -20105 END::INTEGER AS error_code,
       CASE WHEN d.action = 'archived' THEN coalesce(l.n, 0) ELSE 0 END::BIGINT AS links_repointed
FROM decided d LEFT JOIN links l ON d.title_id = l.title_id
