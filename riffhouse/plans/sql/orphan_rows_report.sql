SELECT 'album_band_missing' AS check_name, count(*) AS rows FROM album_rows
  WHERE source_band_id NOT IN (SELECT source_band_id FROM band_rows)
UNION ALL
SELECT 'track_album_missing', count(*) FROM track_rows WHERE album_url NOT IN (SELECT album_url FROM album_rows)
UNION ALL
SELECT 'track_band_mismatch', count(*) FROM track_rows t WHERE NOT EXISTS (
  SELECT 1 FROM album_rows a WHERE a.source_band_id = t.source_band_id AND a.source_album_id = t.source_album_id)
UNION ALL
SELECT 'failure_album_missing', count(*) FROM failed_album_rows WHERE album_url NOT IN (SELECT album_url FROM album_rows)
