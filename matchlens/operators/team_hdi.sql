-- Latest HDI per roster team by country code.
WITH codes AS (
    SELECT lower(country_name) AS name_key, is_override, min(iso3) AS iso3 FROM country_codes GROUP BY ALL
), dim_country AS (
    SELECT t.pool_id, t.team_name AS country_name, coalesce(o.iso3, c.iso3) AS iso3, true AS is_world_cup_team
    FROM (SELECT DISTINCT pool_id, team_name FROM team_roster WHERE team_name IS NOT NULL) t
    LEFT JOIN codes o ON o.name_key = lower(t.team_name) AND o.is_override
    LEFT JOIN codes c ON c.name_key = lower(t.team_name) AND NOT c.is_override
), latest_hdi AS (
    SELECT code AS iso3, entity AS country_name_api, CAST(year AS INTEGER) AS year, CAST(hdi AS DOUBLE) AS hdi
    FROM hdi_rows WHERE code IS NOT NULL AND hdi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY year DESC, hdi DESC, entity DESC) = 1
)
SELECT d.pool_id, d.country_name AS team_name, d.iso3, h.hdi, h.year AS hdi_year
FROM dim_country d LEFT JOIN latest_hdi h ON h.iso3 = d.iso3
