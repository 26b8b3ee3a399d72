WITH editions AS (
  SELECT TIMESTAMP '2025-07-01' - to_days(7 * n::INTEGER) AS e FROM range(1, 26) r(n)
  WHERE TIMESTAMP '2025-07-01' - to_days(7 * n::INTEGER) >= TIMESTAMP '2025-01-01'),
changes AS (SELECT DISTINCT * FROM newsletter_changes),
firsts AS (SELECT user_id, arg_min(struct_pack(f := newsletter), (changed_at, change_id)).f AS flag FROM changes GROUP BY user_id),
at_edition AS (SELECT e, user_id, arg_max(struct_pack(f := newsletter), (changed_at, change_id)) AS latest
               FROM editions JOIN changes ON changed_at <= e GROUP BY ALL),
flags AS (
  SELECT ed.e, u.user_id,
         CASE WHEN a.latest IS NOT NULL THEN a.latest.f WHEN f.user_id IS NULL THEN u.newsletter WHEN f.flag = 'N' THEN 'Y' ELSE 'N' END AS flag
  FROM users u CROSS JOIN editions ed LEFT JOIN firsts f ON f.user_id = u.user_id
  LEFT JOIN at_edition a ON a.user_id = u.user_id AND a.e = ed.e
  WHERE u.signed_up_at IS NULL OR u.signed_up_at <= ed.e),
recipients AS (SELECT e, user_id FROM flags WHERE flag = 'Y'),
titles AS (SELECT video_id AS id, released_at FROM videos UNION ALL SELECT archive_id, released_at FROM archived_titles),
announced AS (
  SELECT DISTINCT e, id FROM editions JOIN titles ON released_at BETWEEN e - INTERVAL 7 DAY AND e
  WHERE id IN (SELECT coalesce(video_id, archive_id) FROM video_categories WHERE category_id IN (SELECT category_id FROM categories)
               AND coalesce(video_id, archive_id) IS NOT NULL)),
readers AS (
  SELECT DISTINCT r.e, r.user_id FROM announced a JOIN viewings v ON coalesce(v.video_id, v.archive_id) = a.id
    AND v.viewed_at >= a.e AND v.viewed_at < a.e + INTERVAL 7 DAY
  JOIN recipients r ON r.e = a.e AND r.user_id = v.user_id)
SELECT e AS edition, (SELECT count(*) FROM announced a WHERE a.e = editions.e) AS titles,
       (SELECT count(*) FROM recipients r WHERE r.e = editions.e) AS recipients,
       (SELECT count(*) FROM readers r WHERE r.e = editions.e) AS readers
FROM editions
