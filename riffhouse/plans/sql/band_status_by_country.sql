SELECT country, status AS band_status, count(DISTINCT source_band_id) AS bands FROM band_rows GROUP BY country, status
