SELECT v.video_id, v.name, v.description, v.duration_min, v.origin_country, v.multi_language, c.category_id, c.name AS category_name
FROM videos v JOIN video_categories vc ON vc.video_id = v.video_id JOIN categories c ON c.category_id = vc.category_id
WHERE v.released_at >= TIMESTAMP '2025-06-24 00:00:00'
