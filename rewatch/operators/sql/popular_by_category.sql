WITH v AS (SELECT DISTINCT * FROM viewings WHERE viewed_at >= TIMESTAMP '2025-06-17 00:00:00'),
m AS (
  SELECT vc.category_id, vi.video_id, vi.name, vi.description, vi.duration_min, vi.origin_country, vi.multi_language
  FROM v JOIN videos vi ON vi.video_id = v.video_id JOIN video_categories vc ON vc.video_id = vi.video_id),
g AS (
  SELECT category_id, name, description, duration_min, origin_country, multi_language, COUNT(*) AS views, MIN(video_id) AS video_id
  FROM m GROUP BY category_id, name, description, duration_min, origin_country, multi_language),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY views DESC, video_id) AS rank FROM g
      WHERE category_id IN (SELECT category_id FROM categories))
SELECT category_id, rank::INTEGER AS rank, video_id, name, description, duration_min, origin_country, multi_language, views::BIGINT AS views
FROM r WHERE rank <= 5
