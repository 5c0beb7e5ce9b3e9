SELECT row_number() OVER (ORDER BY source_band_id NULLS FIRST, band_name NULLS FIRST, genre NULLS FIRST, country NULLS FIRST, band_status NULLS FIRST, band_url NULLS FIRST) - 1 AS stg_band_id, * FROM (SELECT DISTINCT source_band_id, name AS band_name, genre, country, status AS band_status, url AS band_url FROM band_rows)
