WITH h AS (
  SELECT DISTINCT user_id, COALESCE(video_id, archive_id) AS t FROM (SELECT DISTINCT * FROM viewings)
  WHERE user_id IS NOT NULL AND COALESCE(video_id, archive_id) IS NOT NULL),
p AS (
  SELECT a.t AS title1, b.t AS title2, COUNT(*)::BIGINT AS count
  FROM h a JOIN h b ON a.user_id = b.user_id AND a.t < b.t GROUP BY 1, 2)
SELECT title1, title2, count, rank FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY count DESC, title1, title2)::INTEGER AS rank FROM p) WHERE rank <= 10
