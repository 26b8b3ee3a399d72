WITH views AS (
  SELECT e.show_id, count(DISTINCT v.viewing_id) AS views
  FROM viewings v JOIN show_episodes e ON coalesce(e.video_id, e.archive_id) = coalesce(v.video_id, v.archive_id)
  WHERE v.viewed_at >= TIMESTAMP '2025-07-01' - INTERVAL 14 DAY
  GROUP BY e.show_id
),
offered AS (
  SELECT DISTINCT f.user_id, f.category_id, s.show_id, s.name, v.views
  FROM user_categories f
  JOIN categories c ON c.category_id = f.category_id
  JOIN show_categories l ON l.category_id = f.category_id
  JOIN shows s ON s.show_id = l.show_id AND s.status = 'ACTIVE'
  JOIN views v ON v.show_id = s.show_id
  WHERE NOT EXISTS (SELECT 1 FROM subscriptions b WHERE b.user_id = f.user_id AND b.show_id = s.show_id)
)
SELECT user_id, category_id, row_number() OVER (PARTITION BY user_id, category_id ORDER BY views DESC, show_id) AS rank, show_id, name, views
FROM offered
QUALIFY rank <= 5
