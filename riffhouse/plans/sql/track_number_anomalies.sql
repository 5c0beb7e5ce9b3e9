WITH t AS (SELECT DISTINCT * FROM track_rows),
n AS (SELECT source_band_id, source_album_id, CASE WHEN regexp_full_match(track_number, '-?[0-9]+') THEN TRY_CAST(track_number AS INTEGER) END AS num FROM t),
g AS (SELECT source_band_id, source_album_id, count(*) AS tracks, max(num) AS max_number,
        count(*) FILTER (WHERE num IS NULL) AS null_numbers, count(DISTINCT num) AS dn,
        count(DISTINCT num) FILTER (WHERE num >= 1) AS pn
      FROM n GROUP BY source_band_id, source_album_id),
o AS (SELECT source_band_id, source_album_id, tracks, max_number, null_numbers,
        tracks - dn - null_numbers AS repeated_numbers,
        greatest(coalesce(max_number, 0) - pn, 0) AS missing_numbers FROM g)
SELECT * FROM o WHERE null_numbers > 0 OR repeated_numbers > 0 OR missing_numbers > 0 OR max_number > tracks
