SELECT row_number() OVER (ORDER BY country) - 1 AS stg_country_id, country AS country_name FROM (SELECT DISTINCT country FROM band_rows WHERE country IS NOT NULL)
