WITH a AS (SELECT count(*) AS album_rows FROM album_rows),
t AS (SELECT count(DISTINCT album_url) AS processed_urls, count(*) AS tracks FROM track_rows),
p AS (SELECT album_rows, processed_urls, tracks,
        CASE WHEN album_rows > 0 THEN 100.0 * processed_urls / album_rows END AS pct FROM a, t)
SELECT album_rows, processed_urls, tracks, CAST(pct AS DOUBLE) AS pct,
  CAST(CASE WHEN pct IS NOT NULL AND pct <> 0 THEN 100.0 * tracks / pct END AS DOUBLE) AS estimated_tracks FROM p
