WITH f AS (SELECT DISTINCT kind, url, attempt, status, fetched_at FROM responses), marked AS (
  SELECT *, coalesce(fetched_at - lag(fetched_at) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM f WINDOW w AS (PARTITION BY kind ORDER BY fetched_at)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY kind ORDER BY fetched_at RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT kind, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS fetches,
  count(*) FILTER (WHERE status IS NULL OR status >= 400) AS errors
FROM numbered GROUP BY kind, session
