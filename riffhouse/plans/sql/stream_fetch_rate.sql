WITH d AS (SELECT DISTINCT kind, url, attempt, status, fetched_at FROM responses)
SELECT date_trunc('hour', fetched_at) AS window_start, kind, count(*) AS fetches,
  count(*) FILTER (WHERE status IS NULL OR status >= 400) AS errors
FROM d GROUP BY 1, 2
