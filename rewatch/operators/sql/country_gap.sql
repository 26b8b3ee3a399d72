WITH v AS (SELECT DISTINCT * FROM viewings),
av AS (SELECT video_id AS id, name FROM videos UNION ALL SELECT archive_id, name FROM archived_titles),
c AS (
  SELECT av.name,
         COUNT(CASE WHEN u.country = 'France' THEN v.viewing_id END) AS a_views,
         COUNT(CASE WHEN u.country = 'Germany' THEN v.viewing_id END) AS b_views
  FROM av LEFT JOIN v ON (v.video_id = av.id OR v.archive_id = av.id)
  LEFT JOIN users u ON v.user_id = u.user_id
  GROUP BY av.name)
SELECT name, a_views::BIGINT AS a_views, b_views::BIGINT AS b_views, ABS(a_views - b_views)::BIGINT AS gap FROM c ORDER BY gap DESC
