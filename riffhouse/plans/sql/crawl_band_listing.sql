WITH r AS (
  SELECT DISTINCT kind, url, attempt, status, body FROM responses WHERE kind = 'listing'
), l AS (
  SELECT url, max(attempt) AS a FROM r GROUP BY url
), ok AS (
  SELECT r.url, r.body FROM r JOIN l ON r.url = l.url AND r.attempt = l.a
  WHERE r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body)
), items AS (
  SELECT url, unnest(from_json(body, '{"aaData": [["VARCHAR"]]}').aaData) AS item FROM ok
), c AS (
  SELECT regexp_extract(item[1], '^<a href=''(.+)''>(.+)</a>$', 1) AS url, regexp_extract(item[1], '^<a href=''(.+)''>(.+)</a>$', 2) AS name,
         item[2] AS country, item[3] AS genre, item[4] AS status_cell, item[1] AS link
  FROM items
), i AS (
  SELECT *, regexp_extract(url, '[^/]*$', 0) AS last_part FROM c
  WHERE regexp_matches(link, '^<a href=''(.+)''>(.+)</a>$') AND regexp_matches(status_cell, '^<span class=".+">(.+)</span>$')
)
SELECT CASE WHEN regexp_full_match(last_part, '-?[0-9]+') THEN TRY_CAST(last_part AS BIGINT) END AS source_band_id,
  name, nullif(genre, '') AS genre, nullif(country, '') AS country,
  regexp_extract(status_cell, '^<span class=".+">(.+)</span>$', 1) AS status, url
FROM i WHERE (CASE WHEN regexp_full_match(last_part, '-?[0-9]+') THEN TRY_CAST(last_part AS BIGINT) END) IS NOT NULL
