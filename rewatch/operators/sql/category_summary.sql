WITH m AS (SELECT DISTINCT category_id, COALESCE(video_id, archive_id) AS t FROM video_categories WHERE COALESCE(video_id, archive_id) IS NOT NULL),
v AS (SELECT DISTINCT viewing_id, COALESCE(video_id, archive_id) AS t FROM viewings
      WHERE viewed_at >= TIMESTAMP '2025-06-17 00:00:00' AND viewed_at <= TIMESTAMP '2025-07-01 00:00:00')
SELECT c.category_id, c.name,
       (SELECT COUNT(DISTINCT user_id) FROM user_categories uc WHERE uc.category_id = c.category_id)::BIGINT AS followers,
       (SELECT COUNT(*) FROM m WHERE m.category_id = c.category_id)::BIGINT AS titles,
       (SELECT COUNT(*) FROM m WHERE m.category_id = c.category_id AND m.t IN (SELECT video_id FROM videos))::BIGINT AS live_titles,
       (SELECT COUNT(DISTINCT v.viewing_id) FROM m JOIN v ON v.t = m.t WHERE m.category_id = c.category_id)::BIGINT AS recent_views
FROM categories c
