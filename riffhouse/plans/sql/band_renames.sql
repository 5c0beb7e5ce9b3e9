WITH s AS (SELECT DISTINCT source_band_id, name AS band_name, 1 AS fs, 0 AS fw FROM band_rows),
w AS (SELECT DISTINCT source_band_id, band_name, 0 AS fs, 1 AS fw FROM wh_bands),
a AS (SELECT source_band_id, band_name, max(fs) AS fs, max(fw) AS fw FROM (SELECT * FROM s UNION ALL SELECT * FROM w)
      GROUP BY source_band_id, band_name)
SELECT source_band_id, list_sort(list(band_name)) AS names, CAST(sum(fs) AS BIGINT) AS in_staging, CAST(sum(fw) AS BIGINT) AS in_warehouse
FROM a GROUP BY source_band_id HAVING count(*) >= 2
