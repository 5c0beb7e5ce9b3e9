WITH t AS (SELECT DISTINCT * FROM track_rows WHERE track_name IS NOT NULL),
w AS (SELECT source_album_id, unnest(regexp_extract_all(lower(track_name), '[\p{L}\p{Nd}'']+')) AS word FROM t)
SELECT word, count(*) AS occurrences, count(DISTINCT source_album_id) AS albums FROM w GROUP BY word
