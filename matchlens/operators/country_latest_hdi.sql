-- Latest human development index per country code.
WITH latest_hdi AS (
    SELECT code AS iso3, entity AS country_name_api, CAST(year AS INTEGER) AS year, CAST(hdi AS DOUBLE) AS hdi
    FROM hdi_rows WHERE code IS NOT NULL AND hdi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY year DESC, hdi DESC, entity DESC) = 1
)
SELECT * FROM latest_hdi
