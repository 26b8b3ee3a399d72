WITH t AS (
  SELECT video_id AS id, name, description, duration_min, released_at, origin_country, multi_language, expires_at, 'DISPONIBLE' AS statut FROM videos
  UNION ALL
  SELECT archive_id, name, description, duration_min, released_at, origin_country, multi_language, expires_at, 'INDISPONIBLE' FROM archived_titles),
n AS (SELECT id, COUNT(*) AS c FROM t GROUP BY id),
single AS (
  SELECT t.id,
         json_object('id', t.id, 'nom', t.name, 'description', t.description, 'duree', t.duration_min,
                     'dateSortie', strftime(t.released_at, '%Y-%m-%dT%H:%M:%S'), 'paysOrigin', t.origin_country,
                     'multiLangue', t.multi_language, 'dateExpiree', strftime(t.expires_at, '%Y-%m-%dT%H:%M:%S'),
                     'statut', t.statut)::VARCHAR AS json
  FROM t JOIN n ON n.id = t.id WHERE n.c = 1)
SELECT n.id AS title_id, CASE WHEN n.c > 1 THEN 'ambiguous' ELSE 'ok' END AS status, single.json
FROM n LEFT JOIN single ON single.id = n.id
