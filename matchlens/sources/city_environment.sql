-- Mean 2023 temperature and humidity and elevation per fetched city.
WITH weather AS (
    SELECT geonameid, start_date, end_date,
           CASE WHEN json_valid(body) THEN list_avg(TRY_CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[])) END AS avg_temperature,
           CASE WHEN json_valid(body) THEN list_avg(TRY_CAST(json_extract(body, '$.daily.relative_humidity_2m_mean') AS DOUBLE[])) END AS avg_humidity
    FROM climate_payloads WHERE kind = 'weather'
    QUALIFY row_number() OVER (PARTITION BY geonameid, start_date, end_date ORDER BY request_id DESC) = 1
), elevation AS (
    SELECT geonameid,
           CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.elevation[0]') AS DOUBLE) END AS elevation_meters
    FROM climate_payloads WHERE kind = 'elevation'
    QUALIFY row_number() OVER (PARTITION BY geonameid ORDER BY request_id DESC) = 1
), city_environment AS (
    SELECT g.geonameid, g.name AS city_name, g.country_code,
           w.avg_temperature AS avg_temperature_annual, w.avg_humidity AS avg_humidity_annual, e.elevation_meters
    FROM gazetteer_rows g
    LEFT JOIN weather w ON w.geonameid = g.geonameid AND w.start_date = DATE '2023-01-01' AND w.end_date = DATE '2023-12-31'
    LEFT JOIN elevation e ON e.geonameid = g.geonameid
    WHERE g.geonameid IN (SELECT geonameid FROM climate_payloads)
)
SELECT * FROM city_environment
