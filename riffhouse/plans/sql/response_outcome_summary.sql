WITH tr AS (WITH r AS (
    SELECT DISTINCT kind, url, attempt, status FROM responses WHERE kind IN ('listing', 'discography', 'album')
  ), l AS (
    SELECT kind, url, max(attempt) AS attempts FROM r GROUP BY kind, url
  ), s AS (
    SELECT l.kind, l.url, l.attempts, r.status FROM l JOIN r ON r.kind = l.kind AND r.url = l.url AND r.attempt = l.attempts
  ), o AS (
    SELECT kind, url, CAST(attempts AS INTEGER) AS attempts, CAST(status AS INTEGER) AS status,
      CASE kind
        WHEN 'listing' THEN CASE WHEN status = 200 THEN 'ok' WHEN status IS NULL THEN 'failed'
                                 WHEN attempts < 4 THEN 'retry' ELSE 'failed' END
        WHEN 'discography' THEN CASE WHEN status IS NOT NULL THEN 'ok' WHEN attempts < 3 THEN 'retry' ELSE 'failed' END
        ELSE CASE WHEN status IS NULL THEN 'failed' WHEN status <> 520 THEN 'ok'
                  WHEN attempts < 2 THEN 'retry' ELSE 'failed' END
      END AS outcome
    FROM s
  )
  SELECT kind, url, attempts, status, outcome,
    CAST(CASE WHEN outcome = 'retry' THEN CASE kind WHEN 'listing' THEN 0 WHEN 'discography' THEN 120 ELSE 15 END END AS INTEGER) AS wait_s
  FROM o)
SELECT kind, outcome, status, count(*) AS urls, CAST(sum(attempts) AS BIGINT) AS attempts_total FROM tr GROUP BY kind, outcome, status
