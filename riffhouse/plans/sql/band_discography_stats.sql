WITH sa AS (SELECT DISTINCT source_band_id, band_name, source_album_id, album_name, album_type, CASE WHEN regexp_full_match(year, '-?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year, review, album_url FROM album_rows),
st AS (SELECT DISTINCT source_band_id, band_name, source_album_id, album_name, album_url, track_name, CASE WHEN regexp_full_match(track_number, '-?[0-9]+') THEN TRY_CAST(track_number AS INTEGER) END AS track_number, track_length
       FROM track_rows WHERE track_number IS NULL OR (CASE WHEN regexp_full_match(track_number, '-?[0-9]+') THEN TRY_CAST(track_number AS INTEGER) END) IS NOT NULL),
a AS (SELECT source_band_id, count(DISTINCT source_album_id) AS albums,
        count(DISTINCT CASE WHEN album_type = 'Full-length' THEN source_album_id END) AS full_lengths,
        min(year) AS first_year, max(year) AS last_year FROM sa GROUP BY source_band_id),
t AS (SELECT source_band_id, count(*) AS tracks FROM st GROUP BY source_band_id)
SELECT a.source_band_id, albums, full_lengths, first_year, last_year, coalesce(t.tracks, 0) AS tracks
FROM a LEFT JOIN t ON a.source_band_id = t.source_band_id
