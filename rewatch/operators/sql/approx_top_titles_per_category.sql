WITH once AS (
  SELECT DISTINCT ON (viewing_id) viewing_id, coalesce(video_id, archive_id) AS title_id FROM viewings
  WHERE viewed_at >= TIMESTAMP '2025-06-17 00:00:00' AND viewed_at <= TIMESTAMP '2025-07-01 00:00:00'
  ORDER BY viewing_id
),
members AS (
  SELECT DISTINCT coalesce(video_id, archive_id) AS title_id, category_id
  FROM video_categories WHERE coalesce(video_id, archive_id) IS NOT NULL
),
counted AS (
  SELECT m.category_id, o.title_id, count(*) AS views FROM once o JOIN members m ON o.title_id = m.title_id
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY views DESC, title_id) AS rank FROM counted
)
SELECT category_id, rank::INTEGER AS rank, title_id, views::BIGINT AS views FROM ranked WHERE rank <= 10
