WITH k AS (
  SELECT DISTINCT lower(regexp_replace(name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS name_key, source_band_id, country FROM band_rows)
SELECT name_key, count(DISTINCT source_band_id) AS bands,
  coalesce(list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)), []) AS countries
FROM k GROUP BY name_key HAVING count(DISTINCT source_band_id) >= 2
