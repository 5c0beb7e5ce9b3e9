WITH c AS (SELECT DISTINCT source_band_id, country FROM band_rows WHERE country IS NOT NULL),
a AS (SELECT source_band_id, count(DISTINCT source_album_id) AS albums FROM album_rows GROUP BY source_band_id),
r AS (SELECT country, source_band_id, albums, CAST(rank() OVER (PARTITION BY country ORDER BY albums DESC) AS INTEGER) AS rnk
      FROM c JOIN a USING (source_band_id))
SELECT * FROM r WHERE rnk <= 10
