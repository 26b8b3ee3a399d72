WITH ids AS (SELECT video_id AS id FROM videos UNION SELECT archive_id FROM archived_titles),
v AS (SELECT DISTINCT * FROM viewings),
vs AS (SELECT COALESCE(video_id, archive_id) AS id, COUNT(*) AS views,
              COUNT(*) FILTER (WHERE viewed_at >= TIMESTAMP '2025-06-17 00:00:00' AND viewed_at <= TIMESTAMP '2025-07-01 00:00:00') AS recent_views,
              COUNT(DISTINCT user_id) AS viewers FROM v GROUP BY 1),
fs AS (SELECT COALESCE(video_id, archive_id) AS id, COUNT(*) AS favourites FROM favourites GROUP BY 1),
cs AS (SELECT COALESCE(video_id, archive_id) AS id, COUNT(DISTINCT category_id) AS categories FROM video_categories GROUP BY 1)
SELECT ids.id AS title_id,
       COALESCE((SELECT MIN(name) FROM videos WHERE video_id = ids.id), (SELECT MIN(name) FROM archived_titles WHERE archive_id = ids.id)) AS name,
       CASE WHEN ids.id IN (SELECT video_id FROM videos) THEN 'DISPONIBLE' ELSE 'INDISPONIBLE' END AS status,
       COALESCE(vs.views, 0)::BIGINT AS views, COALESCE(vs.recent_views, 0)::BIGINT AS recent_views, COALESCE(vs.viewers, 0)::BIGINT AS viewers,
       COALESCE(fs.favourites, 0)::BIGINT AS favourites, COALESCE(cs.categories, 0)::BIGINT AS categories
FROM ids LEFT JOIN vs ON vs.id = ids.id LEFT JOIN fs ON fs.id = ids.id LEFT JOIN cs ON cs.id = ids.id
