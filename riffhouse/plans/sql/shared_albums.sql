SELECT source_album_id, count(DISTINCT source_band_id) AS bands, list_sort(list(DISTINCT source_band_id)) AS band_ids
FROM album_rows GROUP BY source_album_id HAVING count(DISTINCT source_band_id) >= 2
