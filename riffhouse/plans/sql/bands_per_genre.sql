SELECT genre, count(*) AS band_count FROM (SELECT DISTINCT source_band_id, name AS band_name, genre, country, status AS band_status, url AS band_url FROM band_rows) GROUP BY genre ORDER BY band_count DESC
