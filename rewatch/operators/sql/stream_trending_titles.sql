WITH once AS (
  SELECT DISTINCT ON (viewing_id) viewing_id, coalesce(video_id, archive_id) AS title_id, viewed_at
  FROM viewings WHERE viewed_at IS NOT NULL ORDER BY viewing_id
),
members AS (
  SELECT DISTINCT coalesce(video_id, archive_id) AS title_id, category_id
  FROM video_categories WHERE coalesce(video_id, archive_id) IS NOT NULL
),
counted AS (
  SELECT date_trunc('day', o.viewed_at) + r.k * INTERVAL 1 DAY AS window_end, m.category_id, o.title_id,
         count(*) AS views
  FROM once o JOIN members m ON o.title_id = m.title_id, range(1, 15) r(k)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end, category_id ORDER BY views DESC, title_id) AS rank
  FROM counted
)
SELECT window_end, category_id, rank::INTEGER AS rank, title_id, views::BIGINT AS views FROM ranked WHERE rank <= 5
