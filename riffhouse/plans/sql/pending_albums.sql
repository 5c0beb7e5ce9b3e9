SELECT DISTINCT source_band_id, band_name, source_album_id, album_name, album_url FROM album_rows
WHERE album_url NOT IN (SELECT album_url FROM track_rows)
