WITH sb AS (SELECT DISTINCT source_band_id, name AS band_name, genre, country, status AS band_status, url AS band_url FROM band_rows), c AS (SELECT country_id, country_name, deleted FROM wh_countries
UNION ALL
SELECT (SELECT coalesce(max(country_id), 0) FROM wh_countries) + row_number() OVER (ORDER BY country_name) AS country_id,
  country_name, 0 AS deleted
FROM (SELECT DISTINCT country AS country_name FROM band_rows WHERE country IS NOT NULL
      AND country NOT IN (SELECT country_name FROM wh_countries))),
n AS (SELECT * FROM sb WHERE NOT EXISTS (
  SELECT 1 FROM wh_bands w WHERE w.source_band_id = sb.source_band_id AND w.band_name = sb.band_name))
SELECT (SELECT coalesce(max(band_id), 0) FROM wh_bands) + row_number() OVER (ORDER BY source_band_id NULLS FIRST, band_name NULLS FIRST, genre NULLS FIRST, country NULLS FIRST, band_status NULLS FIRST, band_url NULLS FIRST) AS band_id,
  n.source_band_id, n.band_name, n.genre, c.country_id, n.band_status, n.band_url, 0 AS deleted
FROM n LEFT JOIN c ON c.country_name = n.country
