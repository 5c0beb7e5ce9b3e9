WITH f AS (
  SELECT kind, url, status, fetched_at FROM responses UNION SELECT kind, url, status, fetched_at FROM fetch_log
), failed AS (
  SELECT DISTINCT kind, url, fetched_at AS failed_at FROM f WHERE status IS NULL OR status >= 400
), found AS (
  SELECT failed.kind, failed.url, failed_at, min(ok.fetched_at) AS recovered_at
  FROM failed LEFT JOIN f AS ok ON ok.kind = failed.kind AND ok.url = failed.url AND ok.status < 400 AND ok.fetched_at > failed_at
  GROUP BY failed.kind, failed.url, failed_at
)
SELECT *, date_diff('microsecond', failed_at, recovered_at) / 1e6 AS recovery_s FROM found
