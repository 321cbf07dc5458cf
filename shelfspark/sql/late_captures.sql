-- Captures fetched earlier than some capture stored before them (DuckDB).
WITH c AS (SELECT DISTINCT capture_id, url, fetched_at FROM page_captures),
p AS (
  SELECT *, max(fetched_at) OVER (ORDER BY capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM c
)
SELECT capture_id, url, fetched_at,
       CAST((epoch_us(prior_max) - epoch_us(fetched_at)) // 1000000 AS BIGINT) AS late_seconds
FROM p
WHERE fetched_at < prior_max
