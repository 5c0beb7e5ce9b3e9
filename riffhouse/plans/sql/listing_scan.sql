WITH r AS (
  SELECT DISTINCT kind, url, attempt, status, body FROM responses WHERE kind = 'listing'
), l AS (
  SELECT url, max(attempt) AS a FROM r GROUP BY url
), ok AS (
  SELECT r.url, r.body FROM r JOIN l ON r.url = l.url AND r.attempt = l.a
  WHERE r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body)
), items AS (
  SELECT url, unnest(from_json(body, '{"aaData": [["VARCHAR"]]}').aaData) AS item FROM ok
)
SELECT item[1] AS band, item[2] AS country, item[3] AS genre, item[4] AS status FROM items
