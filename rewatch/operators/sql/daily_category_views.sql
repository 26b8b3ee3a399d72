WITH v AS (SELECT DISTINCT * FROM viewings WHERE viewed_at IS NOT NULL),
m AS (SELECT DISTINCT category_id, COALESCE(video_id, archive_id) AS t FROM video_categories WHERE COALESCE(video_id, archive_id) IS NOT NULL),
d AS (SELECT m.category_id, CAST(v.viewed_at AS DATE) AS day, COUNT(*) AS views
      FROM v JOIN m ON m.t = COALESCE(v.video_id, v.archive_id) GROUP BY 1, 2)
SELECT a.category_id, a.day, a.views::BIGINT AS views, SUM(b.views)::BIGINT AS views_14d
FROM d a JOIN d b ON a.category_id = b.category_id AND b.day BETWEEN a.day - 13 AND a.day
GROUP BY a.category_id, a.day, a.views
