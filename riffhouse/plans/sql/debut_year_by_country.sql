WITH d AS (SELECT source_band_id, min(CASE WHEN regexp_full_match(year, '-?[0-9]+') THEN TRY_CAST(year AS INTEGER) END) AS debut FROM album_rows GROUP BY source_band_id HAVING min(CASE WHEN regexp_full_match(year, '-?[0-9]+') THEN TRY_CAST(year AS INTEGER) END) IS NOT NULL),
c AS (SELECT DISTINCT source_band_id, country FROM band_rows WHERE country IS NOT NULL),
r AS (SELECT country, debut, row_number() OVER (PARTITION BY country ORDER BY debut) AS rn,
        count(*) OVER (PARTITION BY country) AS n FROM c JOIN d USING (source_band_id))
SELECT country, max(n) AS bands, min(debut) AS earliest, min(debut) FILTER (WHERE rn * 2 >= n) AS median FROM r GROUP BY country
