WITH r AS (
  SELECT DISTINCT kind, url, attempt, status, body FROM responses WHERE kind = 'listing'
), l AS (
  SELECT url, max(attempt) AS a FROM r GROUP BY url
), ok AS (
  SELECT r.url, r.body FROM r JOIN l ON r.url = l.url AND r.attempt = l.a
  WHERE r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body)
), t AS (
  SELECT regexp_extract(url, '/ajax-letter/l/([^/]+)/json', 1) AS letter,
         max(CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.iTotalRecords')), '-?[0-9]+')
                  THEN TRY_CAST(trim(json_extract_string(body, '$.iTotalRecords')) AS BIGINT) END) AS total
  FROM ok GROUP BY 1
), b AS (
  SELECT unnest(['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q','R','S','T','U','V','W','X','Y','Z','NBR','~']) AS letter
), base AS (
  SELECT min(nullif(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)', 1), '')) AS base FROM responses WHERE kind = 'listing'
), o AS (
  SELECT b.letter, unnest(range(0, greatest(coalesce(t.total, 0), 1), 500)) AS "offset" FROM b LEFT JOIN t ON t.letter = b.letter
)
SELECT letter, CAST("offset" AS BIGINT) AS "offset",
  base || '/browse/ajax-letter/l/' || letter || '/json?sEcho=1&iDisplayStart=' || CAST("offset" AS VARCHAR) || '&iDisplayLength=500' AS url
FROM o, base
