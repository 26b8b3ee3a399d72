WITH f AS (SELECT DISTINCT user_id, COALESCE(video_id, archive_id) AS t FROM favourites WHERE COALESCE(video_id, archive_id) IS NOT NULL),
av AS (SELECT video_id AS id, 'DISPONIBLE' AS status, name, description, duration_min, origin_country, multi_language FROM videos
       UNION ALL SELECT archive_id, 'INDISPONIBLE', name, description, duration_min, origin_country, multi_language FROM archived_titles)
SELECT f.user_id, f.t AS title_id, av.status, av.name, av.description, av.duration_min, av.origin_country, av.multi_language
FROM f JOIN av ON av.id = f.t
