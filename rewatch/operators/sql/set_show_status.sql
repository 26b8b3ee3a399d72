WITH changes AS (
  SELECT show_id,
         CASE WHEN status = 'ACTIVE' AND expires_at <= TIMESTAMP '2025-07-01 00:00:00' THEN 'ARCHIVE'
              WHEN status = 'ARCHIVE' AND released_at <= TIMESTAMP '2025-07-01 00:00:00'
                   AND TIMESTAMP '2025-07-01 00:00:00' < expires_at THEN 'ACTIVE' END AS new_status
  FROM shows
),
changed AS (SELECT * FROM changes WHERE new_status IS NOT NULL),
live AS (
  SELECT DISTINCT e.show_id, e.video_id AS title_id, c.new_status
  FROM show_episodes e JOIN changed c ON e.show_id = c.show_id
  WHERE c.new_status = 'ARCHIVE' AND e.video_id IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL)
),
archived AS (
  SELECT DISTINCT e.show_id, e.archive_id AS title_id, c.new_status
  FROM show_episodes e JOIN changed c ON e.show_id = c.show_id
  WHERE c.new_status = 'ACTIVE' AND e.archive_id IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL)
),
to_archive AS (
  SELECT video_id AS title_id, name, expires_at FROM videos WHERE video_id IN (SELECT title_id FROM live)
),
flagged AS (
  SELECT c.*,
         coalesce(expires_at > TIMESTAMP '2025-07-01 00:00:00', false) AS unexpired,
         title_id IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL) AS id_clash,
         coalesce(name IN (SELECT name FROM archived_titles WHERE name IS NOT NULL), false) AS name_archived
  FROM to_archive c
),
lowest AS (SELECT name, min(title_id) AS lo FROM flagged WHERE NOT unexpired AND NOT id_clash GROUP BY name),
archive_decided AS (
  SELECT f.title_id,
         CASE WHEN f.unexpired THEN 'refused_unexpired'
              WHEN f.id_clash THEN 'refused_id_clash'
              WHEN f.name_archived OR f.title_id <> l.lo THEN 'refused_name_clash'
              ELSE 'archived' END AS action,
         CASE WHEN f.unexpired THEN -20105 END::INTEGER AS error_code
  FROM flagged f LEFT JOIN lowest l ON f.name = l.name
),
restore_decided AS (
  SELECT archive_id AS title_id,
         CASE WHEN NOT coalesce(released_at <= TIMESTAMP '2025-07-01 00:00:00'
                                AND TIMESTAMP '2025-07-01 00:00:00' < expires_at
                                AND expires_at > released_at + INTERVAL 7 DAY, false) THEN 'refused'
              WHEN archive_id IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL) THEN 'refused_id_clash'
              ELSE 'restored' END AS action
  FROM archived_titles WHERE archive_id IN (SELECT title_id FROM archived)
)
SELECT l.show_id, l.title_id, l.new_status, d.action, d.error_code
FROM live l JOIN archive_decided d ON l.title_id = d.title_id
UNION ALL
SELECT a.show_id, a.title_id, a.new_status, d.action, CASE WHEN d.action = 'refused' THEN -20107 END::INTEGER
FROM archived a JOIN restore_decided d ON a.title_id = d.title_id
