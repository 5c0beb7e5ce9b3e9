WITH p AS (
  SELECT source_album_id, TRY_CAST(regexp_extract(review, '^\s*([0-9]+)\s*\(\s*([0-9]+)\s*%\s*\)\s*$', 1) AS INTEGER) AS n,
         TRY_CAST(regexp_extract(review, '^\s*([0-9]+)\s*\(\s*([0-9]+)\s*%\s*\)\s*$', 2) AS INTEGER) AS p
  FROM album_rows WHERE regexp_matches(review, '^\s*([0-9]+)\s*\(\s*([0-9]+)\s*%\s*\)\s*$')
), r AS (SELECT *, row_number() OVER (PARTITION BY source_album_id ORDER BY n DESC, p DESC) AS rn
         FROM p WHERE n IS NOT NULL AND p IS NOT NULL)
SELECT source_album_id, n AS review_count, p AS review_pct FROM r WHERE rn = 1
