SELECT country_id, country_name, deleted FROM wh_countries
UNION ALL
SELECT (SELECT coalesce(max(country_id), 0) FROM wh_countries) + row_number() OVER (ORDER BY country_name) AS country_id,
  country_name, 0 AS deleted
FROM (SELECT DISTINCT country AS country_name FROM band_rows WHERE country IS NOT NULL
      AND country NOT IN (SELECT country_name FROM wh_countries))
