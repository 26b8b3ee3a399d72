WITH v AS (SELECT DISTINCT viewing_id, video_id, archive_id FROM viewings),
pt AS (
  SELECT CASE WHEN v.video_id IN (SELECT video_id FROM videos) THEN v.video_id
              WHEN v.archive_id IN (SELECT archive_id FROM archived_titles) THEN v.archive_id END AS title_id,
         COUNT(*) AS views
  FROM v GROUP BY 1),
s AS (
  SELECT e.show_id, SUM(pt.views) AS views, COUNT(COALESCE(e.video_id, e.archive_id)) AS episodes
  FROM show_episodes e LEFT JOIN pt ON pt.title_id = COALESCE(e.video_id, e.archive_id)
  GROUP BY e.show_id)
SELECT show_id, CASE WHEN episodes > 0 THEN views::DOUBLE / episodes ELSE 0 END AS mean_views FROM s
