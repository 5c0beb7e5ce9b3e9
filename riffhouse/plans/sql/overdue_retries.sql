WITH latest AS (
  SELECT kind, url, attempt, status, fetched_at FROM fetch_log
  QUALIFY row_number() OVER (PARTITION BY kind, url ORDER BY attempt DESC) = 1
), due AS (
  SELECT kind, url, attempt, fetched_at + to_seconds(CASE kind WHEN 'listing' THEN 0 WHEN 'discography' THEN 120 ELSE 15 END) AS retry_at
  FROM latest
  WHERE kind = 'listing' AND status <> 200 AND attempt < 4 OR kind = 'discography' AND status IS NULL AND attempt < 3
     OR kind = 'album' AND status = 520 AND attempt < 2
)
SELECT kind, url, attempt, retry_at FROM due WHERE retry_at <= (SELECT max(fetched_at) FROM fetch_log)
