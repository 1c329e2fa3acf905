-- One row per roster team with its country code.
WITH codes AS (
    SELECT lower(country_name) AS name_key, is_override, min(iso3) AS iso3 FROM country_codes GROUP BY ALL
), dim_country AS (
    SELECT t.pool_id, t.team_name AS country_name, coalesce(o.iso3, c.iso3) AS iso3, true AS is_world_cup_team
    FROM (SELECT DISTINCT pool_id, team_name FROM team_roster WHERE team_name IS NOT NULL) t
    LEFT JOIN codes o ON o.name_key = lower(t.team_name) AND o.is_override
    LEFT JOIN codes c ON c.name_key = lower(t.team_name) AND NOT c.is_override
)
SELECT * FROM dim_country
