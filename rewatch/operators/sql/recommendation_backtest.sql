WITH cutoffs AS (SELECT TIMESTAMP '2025-07-01' - to_days(7 * n::INTEGER) AS t FROM range(1, 60) r(n)),
seen AS (SELECT DISTINCT viewing_id, coalesce(video_id, archive_id) AS id, user_id, viewed_at FROM viewings),
views AS (
  SELECT t, id, count(*) AS n FROM cutoffs JOIN seen ON viewed_at >= t - INTERVAL 14 DAY AND viewed_at < t GROUP BY ALL),
titles AS (
  SELECT video_id AS id, released_at, expires_at FROM videos UNION ALL SELECT archive_id, released_at, expires_at FROM archived_titles),
available AS (SELECT * FROM views v WHERE EXISTS (FROM titles x WHERE x.id = v.id AND x.released_at <= v.t AND v.t < x.expires_at)),
links AS (SELECT DISTINCT category_id, coalesce(video_id, archive_id) AS id FROM video_categories
          WHERE category_id IN (SELECT category_id FROM categories)),
top AS (SELECT t, category_id, id FROM available JOIN links USING (id)
        QUALIFY row_number() OVER (PARTITION BY t, category_id ORDER BY n DESC, id) <= 5),
suggested AS (SELECT DISTINCT t, user_id, id FROM top JOIN user_categories USING (category_id)),
hits AS (SELECT DISTINCT t, s.user_id, s.id FROM suggested s JOIN seen v
         ON v.user_id = s.user_id AND v.id = s.id AND v.viewed_at >= t AND v.viewed_at < t + INTERVAL 7 DAY),
h AS (SELECT t, count(*) AS hits FROM hits GROUP BY t),
s AS (SELECT t, count(DISTINCT user_id) AS accounts, count(*) AS suggestions FROM suggested GROUP BY t)
SELECT t AS cutoff, accounts, suggestions, coalesce(hits, 0) AS hits, coalesce(hits, 0) / suggestions AS hit_rate
FROM s LEFT JOIN h USING (t)
