SELECT 'tracks' AS source_table, 'bad track_number' AS reason, track_number AS raw_value,
  source_band_id, source_album_id, album_url
FROM track_rows WHERE track_number IS NOT NULL AND (CASE WHEN regexp_full_match(track_number, '-?[0-9]+') THEN TRY_CAST(track_number AS INTEGER) END) IS NULL
