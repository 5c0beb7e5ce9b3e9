SELECT row_number() OVER (ORDER BY source_album_id NULLS FIRST, source_band_id NULLS FIRST, band_name NULLS FIRST, album_name NULLS FIRST, album_type NULLS FIRST, year NULLS FIRST, review NULLS FIRST, album_url NULLS FIRST) - 1 AS stg_album_id,
  source_band_id, band_name, source_album_id, album_name, album_type, year, review, album_url
FROM (SELECT DISTINCT source_band_id, band_name, source_album_id, album_name, album_type, CASE WHEN regexp_full_match(year, '-?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year, review, album_url FROM album_rows)
