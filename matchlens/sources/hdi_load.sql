-- HDI rows that carry a country code and a value.
SELECT code AS iso3, entity AS country_name_api, CAST(year AS INTEGER) AS year, CAST(hdi AS DOUBLE) AS hdi
FROM hdi_rows
WHERE code IS NOT NULL AND hdi IS NOT NULL
