WITH t AS (SELECT *, CASE WHEN regexp_full_match(track_number, '-?[0-9]+') THEN TRY_CAST(track_number AS INTEGER) END AS num FROM track_rows)
SELECT row_number() OVER (ORDER BY source_album_id NULLS FIRST, source_band_id NULLS FIRST, num NULLS FIRST,
    band_name NULLS FIRST, album_name NULLS FIRST, album_url NULLS FIRST, track_name NULLS FIRST, track_length NULLS FIRST) - 1 AS stg_track_id,
  source_band_id, band_name, source_album_id, album_name, album_url, track_name, num AS track_number, track_length
FROM t WHERE track_number IS NULL OR num IS NOT NULL
