WITH v AS (SELECT DISTINCT * FROM viewings WHERE viewed_at >= TIMESTAMP '2025-06-17 00:00:00'),
m AS (
  SELECT vc.category_id, vi.video_id, vi.name, vi.description, vi.duration_min, vi.origin_country, vi.multi_language
  FROM v JOIN videos vi ON vi.video_id = v.video_id JOIN video_categories vc ON vc.video_id = vi.video_id),
g AS (
  SELECT category_id, COUNT(*) AS views, MIN(video_id) AS video_id
  FROM m GROUP BY category_id, name, description, duration_min, origin_country, multi_language),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY views DESC, video_id) AS rank FROM g),
pop AS (SELECT DISTINCT uc.user_id, r.video_id FROM user_categories uc JOIN categories c ON c.category_id = uc.category_id
        JOIN r ON r.category_id = uc.category_id WHERE r.rank <= 5),
ne AS (SELECT DISTINCT s.user_id, v.video_id
       FROM subscriptions s JOIN show_episodes e ON e.show_id = s.show_id JOIN videos v ON v.video_id = e.video_id
       WHERE v.released_at >= TIMESTAMP '2025-06-17 00:00:00'
         AND NOT EXISTS (SELECT 1 FROM viewings w WHERE w.user_id = s.user_id AND w.video_id = v.video_id)),
ids AS (SELECT * FROM ne UNION SELECT * FROM pop)
SELECT ids.user_id, ids.video_id,
       EXISTS (SELECT 1 FROM ne WHERE ne.user_id = ids.user_id AND ne.video_id = ids.video_id) AS new_episode,
       EXISTS (SELECT 1 FROM pop WHERE pop.user_id = ids.user_id AND pop.video_id = ids.video_id) AS popular
FROM ids
