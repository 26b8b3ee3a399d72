WITH titles AS (
  SELECT video_id AS id, name, released_at, expires_at, TRUE AS live FROM videos
  UNION ALL
  SELECT archive_id, name, released_at, expires_at, FALSE FROM archived_titles WHERE archive_id NOT IN (SELECT video_id FROM videos)),
links AS (SELECT DISTINCT show_id, coalesce(video_id, archive_id) AS id FROM show_episodes),
episodes AS (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY released_at, id) AS n FROM links JOIN titles USING (id)),
started AS (
  SELECT v.user_id, e.show_id, max(e.n) AS n FROM viewings v JOIN episodes e ON e.id = coalesce(v.video_id, v.archive_id)
  WHERE v.user_id IS NOT NULL GROUP BY ALL),
following AS (
  SELECT s.user_id, s.show_id, s.n, min(e.n) AS next_n FROM started s
  JOIN episodes e ON e.show_id = s.show_id AND e.n > s.n AND e.live GROUP BY ALL)
SELECT f.user_id, f.show_id, a.id AS last_episode_id, b.id AS next_episode_id, b.name, b.expires_at
FROM following f JOIN episodes a ON a.show_id = f.show_id AND a.n = f.n JOIN episodes b ON b.show_id = f.show_id AND b.n = f.next_n
