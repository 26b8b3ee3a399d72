WITH v AS (SELECT DISTINCT viewing_id, video_id, archive_id FROM viewings),
pt AS (
  SELECT CASE WHEN v.video_id IN (SELECT video_id FROM videos) THEN v.video_id
              WHEN v.archive_id IN (SELECT archive_id FROM archived_titles) THEN v.archive_id END AS title_id,
         COUNT(*) AS views
  FROM v GROUP BY 1),
s AS (
  SELECT e.show_id, SUM(pt.views) AS total, COUNT(COALESCE(e.video_id, e.archive_id)) AS n
  FROM show_episodes e LEFT JOIN pt ON pt.title_id = COALESCE(e.video_id, e.archive_id)
  GROUP BY e.show_id),
av AS (SELECT video_id AS id, name, description FROM videos UNION ALL SELECT archive_id, name, description FROM archived_titles)
SELECT e.show_id, sh.name AS show_name, COALESCE(e.video_id, e.archive_id) AS episode_id, av.name AS episode_name, av.description AS episode_description
FROM show_episodes e
JOIN shows sh ON sh.show_id = e.show_id
JOIN pt ON pt.title_id = COALESCE(e.video_id, e.archive_id)
JOIN s ON s.show_id = e.show_id
JOIN av ON av.id = COALESCE(e.video_id, e.archive_id)
WHERE pt.views > 0 AND pt.views * s.n >= 2 * s.total
