WITH a AS (SELECT row_number() OVER (ORDER BY source_album_id NULLS FIRST, source_band_id NULLS FIRST, band_name NULLS FIRST, album_name NULLS FIRST, album_type NULLS FIRST, year NULLS FIRST, review NULLS FIRST, album_url NULLS FIRST) AS album_id, * FROM (SELECT DISTINCT source_band_id, band_name, source_album_id, album_name, album_type, CASE WHEN regexp_full_match(year, '-?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year, review, album_url FROM album_rows)),
b AS (SELECT row_number() OVER (ORDER BY source_band_id NULLS FIRST, band_name NULLS FIRST, genre NULLS FIRST, country NULLS FIRST, band_status NULLS FIRST, band_url NULLS FIRST) AS band_id, sb.source_band_id, sb.band_name, sb.genre,
       c.country_id, sb.band_status, sb.band_url, 0 AS deleted
FROM (SELECT DISTINCT source_band_id, name AS band_name, genre, country, status AS band_status, url AS band_url FROM band_rows) sb LEFT JOIN (SELECT row_number() OVER (ORDER BY country) AS country_id, country AS country_name FROM (SELECT DISTINCT country FROM band_rows WHERE country IS NOT NULL)) c ON c.country_name = sb.country)
SELECT b.band_id, a.album_id, a.album_name, a.album_type, a.year, a.review, a.album_url
FROM a JOIN b ON a.source_band_id = b.source_band_id AND a.band_name = b.band_name
