-- Waits between asking and receipt per hour; the quantiles are waits that occurred.
, waits AS (
  SELECT date_trunc('hour', requested_at) AS window_start,
         (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS wait
  FROM (SELECT DISTINCT request_id, requested_at, received_at FROM pair_requests)
), shares AS (
  SELECT *, cume_dist() OVER (PARTITION BY window_start ORDER BY wait) AS share FROM waits
)
SELECT window_start, count(*) AS requests,
       min(wait) FILTER (WHERE share >= 0.5) AS median_wait, min(wait) FILTER (WHERE share >= 0.99) AS p99_wait
FROM shares GROUP BY 1
