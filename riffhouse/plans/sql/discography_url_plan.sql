SELECT DISTINCT source_band_id, name AS band_name,
  (SELECT min(nullif(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)', 1), '')) FROM band_rows) || '/band/discography/id/' || CAST(source_band_id AS VARCHAR) || '/tab/all' AS url
FROM band_rows
