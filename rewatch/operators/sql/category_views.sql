WITH v AS (SELECT DISTINCT * FROM viewings WHERE viewed_at >= TIMESTAMP '2025-06-17 00:00:00'),
av AS (SELECT video_id AS id FROM videos UNION ALL SELECT archive_id FROM archived_titles)
SELECT c.name AS category, COUNT(v.viewing_id)::BIGINT AS views
FROM categories c
LEFT JOIN video_categories vc ON c.category_id = vc.category_id
LEFT JOIN av ON av.id = vc.video_id
LEFT JOIN v ON (v.video_id = av.id OR v.archive_id = av.id)
GROUP BY c.name
ORDER BY views DESC
