WITH v AS (SELECT DISTINCT viewing_id, video_id, archive_id FROM viewings)
SELECT CASE WHEN v.video_id IN (SELECT video_id FROM videos) THEN v.video_id
            WHEN v.archive_id IN (SELECT archive_id FROM archived_titles) THEN v.archive_id END AS title_id,
       COUNT(*)::BIGINT AS views
FROM v GROUP BY 1
