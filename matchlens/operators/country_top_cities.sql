-- The ten most populous places of each roster country.
WITH codes AS (
    SELECT lower(country_name) AS name_key, is_override, min(iso3) AS iso3 FROM country_codes GROUP BY ALL
), dim_country AS (
    SELECT t.pool_id, t.team_name AS country_name, coalesce(o.iso3, c.iso3) AS iso3, true AS is_world_cup_team
    FROM (SELECT DISTINCT pool_id, team_name FROM team_roster WHERE team_name IS NOT NULL) t
    LEFT JOIN codes o ON o.name_key = lower(t.team_name) AND o.is_override
    LEFT JOIN codes c ON c.name_key = lower(t.team_name) AND NOT c.is_override
), iso AS (
    SELECT iso2, min(iso3) AS iso3 FROM country_codes GROUP BY iso2
)
SELECT i.iso3, CAST(row_number() OVER (PARTITION BY i.iso3 ORDER BY g.population DESC, g.geonameid) AS INTEGER) AS city_rank,
       g.geonameid, g.name AS city_name, g.asciiname AS city_ascii_name, g.country_code, g.latitude, g.longitude,
       g.population
FROM gazetteer_rows g JOIN iso i ON i.iso2 = g.country_code
WHERE i.iso3 IN (SELECT iso3 FROM dim_country WHERE iso3 IS NOT NULL)
QUALIFY city_rank <= 10
