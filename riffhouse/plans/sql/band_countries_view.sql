SELECT country_id, band_id FROM (SELECT row_number() OVER (ORDER BY source_band_id NULLS FIRST, band_name NULLS FIRST, genre NULLS FIRST, country NULLS FIRST, band_status NULLS FIRST, band_url NULLS FIRST) AS band_id, sb.source_band_id, sb.band_name, sb.genre,
       c.country_id, sb.band_status, sb.band_url, 0 AS deleted
FROM (SELECT DISTINCT source_band_id, name AS band_name, genre, country, status AS band_status, url AS band_url FROM band_rows) sb LEFT JOIN (SELECT row_number() OVER (ORDER BY country) AS country_id, country AS country_name FROM (SELECT DISTINCT country FROM band_rows WHERE country IS NOT NULL)) c ON c.country_name = sb.country) WHERE country_id IS NOT NULL
