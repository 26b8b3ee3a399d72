WITH RECURSIVE
c AS (
  SELECT category_id, CASE WHEN coalesce(name, '') = '' THEN 'not_null' WHEN length(name) > 128 THEN 'length' END AS rule
  FROM categories
),
u_early AS (
  SELECT user_id, email, login, password,
    CASE
      WHEN coalesce(login, '') = '' OR coalesce(password, '') = '' OR coalesce(last_name, '') = ''
        OR coalesce(first_name, '') = '' OR birth_date IS NULL OR coalesce(email, '') = '' OR signed_up_at IS NULL
        OR coalesce(newsletter, '') = '' OR coalesce(country, '') = '' THEN 'not_null'
      WHEN length(login) > 128 OR length(last_name) > 128 OR length(first_name) > 128 OR length(country) > 128
        OR length(password) > 255 OR length(email) > 255 THEN 'length'
      WHEN newsletter NOT IN ('N', 'Y') THEN 'domain'
    END AS rule
  FROM users
),
u_email AS (
  SELECT user_id, login, password, coalesce(rule,
    CASE WHEN user_id <> min(user_id) OVER (PARTITION BY email, rule IS NULL) THEN 'unique_email' END) AS rule
  FROM u_early
),
u AS (
  SELECT user_id, coalesce(rule,
    CASE WHEN user_id <> min(user_id) OVER (PARTITION BY login, password, rule IS NULL) THEN 'unique_login_password' END) AS rule
  FROM u_email
),
titles AS (
  SELECT true AS live, video_id AS id, * EXCLUDE (video_id) FROM videos
  UNION ALL BY NAME SELECT false AS live, archive_id AS id, * EXCLUDE (archive_id) FROM archived_titles
),
t_early AS (
  SELECT live, id, name,
    CASE
      WHEN live AND expires_at <= released_at + INTERVAL 7 DAY THEN 'short_availability'
      WHEN live AND released_at > TIMESTAMP '2025-07-01' THEN 'future_release'
      WHEN NOT live AND expires_at > TIMESTAMP '2025-07-01'
        AND (released_at <= TIMESTAMP '2025-07-01' OR expires_at <= released_at + INTERVAL 7 DAY) THEN 'archive_dates'
      WHEN coalesce(name, '') = '' OR coalesce(description, '') = '' OR duration_min IS NULL OR released_at IS NULL
        OR expires_at IS NULL OR coalesce(origin_country, '') = '' OR coalesce(multi_language, '') = ''
        OR coalesce(video_type, '') = '' THEN 'not_null'
      WHEN length(name) > 255 OR length(description) > 512 OR length(origin_country) > 128
        OR length(multi_language) > 1 OR length(video_type) > 8 THEN 'length'
      WHEN multi_language NOT IN ('N', 'Y') OR video_type NOT IN ('Movie', 'Episode') THEN 'domain'
      WHEN live AND expires_at <= released_at THEN 'date_order'
    END AS rule
  FROM titles
),
v AS (SELECT id AS video_id, rule FROM t_early WHERE live),
a_early AS (
  SELECT id AS archive_id, name,
    CASE WHEN id IN (SELECT video_id FROM v WHERE rule IS NULL) THEN 'id_clash' ELSE rule END AS rule
  FROM t_early WHERE NOT live
),
a AS (
  SELECT archive_id, coalesce(rule,
    CASE WHEN archive_id <> min(archive_id) OVER (PARTITION BY name, rule IS NULL) THEN 'unique_name' END) AS rule
  FROM a_early
),
s AS (
  SELECT show_id,
    CASE
      WHEN coalesce(name, '') = '' OR coalesce(description, '') = '' OR released_at IS NULL OR expires_at IS NULL
        OR coalesce(origin_country, '') = '' OR coalesce(multi_language, '') = '' OR coalesce(status, '') = '' THEN 'not_null'
      WHEN length(name) > 255 OR length(description) > 512 OR length(origin_country) > 128
        OR length(multi_language) > 1 OR length(status) > 8 THEN 'length'
      WHEN multi_language NOT IN ('N', 'Y') OR status NOT IN ('ACTIVE', 'ARCHIVE') THEN 'domain'
      WHEN expires_at <= released_at THEN 'date_order'
    END AS rule
  FROM shows
),
links AS (
  SELECT 'show_episodes' AS table_name, false AS keyed, true AS titled, * FROM show_episodes
  UNION ALL BY NAME SELECT 'subscriptions' AS table_name, true AS keyed, false AS titled, * FROM subscriptions
  UNION ALL BY NAME SELECT 'user_categories' AS table_name, true AS keyed, false AS titled, * FROM user_categories
  UNION ALL BY NAME SELECT 'video_categories' AS table_name, false AS keyed, true AS titled, * FROM video_categories
  UNION ALL BY NAME SELECT 'show_categories' AS table_name, true AS keyed, false AS titled, * FROM show_categories
  UNION ALL BY NAME SELECT 'favourites' AS table_name, false AS keyed, true AS titled, * FROM favourites
  UNION ALL BY NAME SELECT DISTINCT 'viewings' AS table_name, false AS keyed, true AS titled, * FROM viewings
),
checked AS (
  SELECT *,
    titled AND (video_id IS NULL) = (archive_id IS NULL) AS bad_pair,
    (show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM s WHERE rule IS NULL))
      OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE rule IS NULL))
      OR (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM c WHERE rule IS NULL))
      OR (video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM v WHERE rule IS NULL))
      OR (archive_id IS NOT NULL AND archive_id NOT IN (SELECT archive_id FROM a WHERE rule IS NULL)) AS dangling,
    row_number() OVER (PARTITION BY table_name, show_id, user_id, category_id, video_id, archive_id) AS copy
  FROM links
),
ruled AS (
  SELECT table_name, user_id, viewing_id, viewed_at,
    CASE
      WHEN table_name = 'viewings' AND viewed_at > TIMESTAMP '2025-07-01' THEN 'future'
      WHEN table_name = 'favourites' AND (bad_pair OR dangling) THEN 'references'
      WHEN bad_pair THEN 'exclusive_refs'
      WHEN dangling THEN 'foreign_key'
      WHEN keyed AND copy > 1 THEN 'primary_key'
    END AS rule
  FROM checked
),
timed AS MATERIALIZED (
  SELECT user_id, epoch(viewed_at) AS moment, row_number() OVER (PARTITION BY user_id ORDER BY viewed_at, viewing_id) AS n
  FROM ruled WHERE table_name = 'viewings' AND rule IS NULL AND user_id IS NOT NULL AND viewed_at IS NOT NULL
),
-- Each account's viewings in turn, with the times of its last three accepted ones.
walk AS (
  SELECT DISTINCT user_id, 0::BIGINT AS n, NULL::DOUBLE AS third, NULL::DOUBLE AS second, NULL::DOUBLE AS latest, true AS fits FROM timed
  UNION ALL
  SELECT user_id, n, CASE WHEN fits THEN second ELSE third END, CASE WHEN fits THEN latest ELSE second END,
    CASE WHEN fits THEN moment ELSE latest END, fits
  FROM (
    SELECT w.user_id, t.n, w.third, w.second, w.latest, t.moment, coalesce(w.third < t.moment - 60, true) AS fits
    FROM walk w JOIN timed t ON t.user_id = w.user_id AND t.n = w.n + 1
  )
),
too_fast AS (SELECT count(*) AS n FROM walk WHERE NOT fits),
too_many AS (
  SELECT coalesce(sum(greatest(n - 300, 0)), 0) AS n
  FROM (SELECT count(*) AS n FROM ruled WHERE table_name = 'favourites' AND rule IS NULL GROUP BY user_id)
),
outcomes AS (
  SELECT 'categories' AS table_name, rule, 1 AS n FROM c
  UNION ALL SELECT 'users', rule, 1 FROM u
  UNION ALL SELECT 'videos', rule, 1 FROM v
  UNION ALL SELECT 'archived_titles', rule, 1 FROM a
  UNION ALL SELECT 'shows', rule, 1 FROM s
  UNION ALL SELECT table_name, rule, 1 FROM ruled
  UNION ALL SELECT 'viewings', NULL, -n FROM too_fast
  UNION ALL SELECT 'viewings', 'rate_limit', n FROM too_fast
  UNION ALL SELECT 'favourites', NULL, -n FROM too_many
  UNION ALL SELECT 'favourites', 'cap', n FROM too_many
)
SELECT table_name, coalesce(rule, 'accepted') AS outcome, sum(n)::BIGINT AS row_count
FROM outcomes GROUP BY ALL HAVING sum(n) > 0
