SELECT country_id, country_name,
  CASE WHEN country_name IN (SELECT country FROM band_rows WHERE country IS NOT NULL) THEN deleted ELSE 1 END AS deleted
FROM wh_countries
