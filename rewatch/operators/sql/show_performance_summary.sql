WITH e AS (SELECT DISTINCT show_id, COALESCE(video_id, archive_id) AS t FROM show_episodes WHERE COALESCE(video_id, archive_id) IS NOT NULL),
v AS (SELECT DISTINCT viewing_id, COALESCE(video_id, archive_id) AS t FROM viewings),
ep AS (SELECT show_id, COUNT(*) AS episodes FROM e GROUP BY 1),
vw AS (SELECT e.show_id, COUNT(DISTINCT v.viewing_id) AS views FROM e JOIN v ON v.t = e.t GROUP BY 1),
sb AS (SELECT show_id, COUNT(DISTINCT user_id) AS subscribers FROM subscriptions GROUP BY 1)
SELECT s.show_id, s.name, s.status, COALESCE(ep.episodes, 0)::BIGINT AS episodes, COALESCE(vw.views, 0)::BIGINT AS views,
       CASE WHEN COALESCE(ep.episodes, 0) > 0 THEN COALESCE(vw.views, 0)::DOUBLE / ep.episodes END AS mean_views,
       COALESCE(sb.subscribers, 0)::BIGINT AS subscribers
FROM shows s LEFT JOIN ep USING (show_id) LEFT JOIN vw USING (show_id) LEFT JOIN sb USING (show_id)
