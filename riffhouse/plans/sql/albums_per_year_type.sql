SELECT year, album_type, count(DISTINCT source_album_id) AS albums FROM (SELECT DISTINCT source_band_id, band_name, source_album_id, album_name, album_type, CASE WHEN regexp_full_match(year, '-?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year, review, album_url FROM album_rows) GROUP BY year, album_type
