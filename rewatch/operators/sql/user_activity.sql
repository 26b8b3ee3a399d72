WITH v AS (SELECT DISTINCT * FROM viewings WHERE user_id IS NOT NULL),
s AS (SELECT user_id, COUNT(DISTINCT show_id) AS shows FROM subscriptions GROUP BY user_id),
f AS (SELECT user_id, COUNT(DISTINCT video_id) + COUNT(DISTINCT archive_id) AS favourites FROM favourites GROUP BY user_id),
w AS (SELECT user_id, COUNT(*) AS viewings, COUNT(DISTINCT COALESCE(video_id, archive_id)) AS distinct_titles FROM v GROUP BY user_id)
SELECT u.user_id, u.login, COALESCE(s.shows, 0)::BIGINT AS shows, COALESCE(f.favourites, 0)::BIGINT AS favourites,
       COALESCE(w.viewings, 0)::BIGINT AS viewings, COALESCE(w.distinct_titles, 0)::BIGINT AS distinct_titles
FROM users u LEFT JOIN s USING (user_id) LEFT JOIN f USING (user_id) LEFT JOIN w USING (user_id)
