-- Climate and altitude profile per roster team from its country's top cities.
WITH codes AS (
    SELECT lower(country_name) AS name_key, is_override, min(iso3) AS iso3 FROM country_codes GROUP BY ALL
), dim_country AS (
    SELECT t.pool_id, t.team_name AS country_name, coalesce(o.iso3, c.iso3) AS iso3, true AS is_world_cup_team
    FROM (SELECT DISTINCT pool_id, team_name FROM team_roster WHERE team_name IS NOT NULL) t
    LEFT JOIN codes o ON o.name_key = lower(t.team_name) AND o.is_override
    LEFT JOIN codes c ON c.name_key = lower(t.team_name) AND NOT c.is_override
), weather AS (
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
), iso AS (
    SELECT iso2, min(iso3) AS iso3 FROM country_codes GROUP BY iso2
), top_cities AS (
    SELECT i.iso3, g.geonameid
    FROM gazetteer_rows g JOIN iso i ON i.iso2 = g.country_code
    WHERE i.iso3 IN (SELECT iso3 FROM dim_country WHERE iso3 IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY i.iso3 ORDER BY g.population DESC, g.geonameid) <= 10
), per_country AS (
    SELECT t.iso3, avg(c.avg_temperature_annual) AS avg_temperature_annual,
           avg(c.avg_humidity_annual) AS avg_humidity_annual, avg(c.elevation_meters) AS avg_elevation_meters,
           min(c.elevation_meters) AS min_elevation_meters, max(c.elevation_meters) AS max_elevation_meters,
           count(*) AS cities_used
    FROM top_cities t JOIN city_environment c ON c.geonameid = t.geonameid
    GROUP BY t.iso3
)
SELECT d.pool_id, d.country_name AS team_name, d.iso3, p.avg_temperature_annual, p.avg_humidity_annual,
       p.avg_elevation_meters, p.min_elevation_meters, p.max_elevation_meters, coalesce(p.cities_used, 0) AS cities_used
FROM dim_country d LEFT JOIN per_country p ON p.iso3 = d.iso3
