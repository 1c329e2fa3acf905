-- Roster rows whose team name is set and unique within the pool.
SELECT team_id, pool_id, team_name, team_name_pt, iso2, iso3, group_name
FROM team_roster
WHERE team_name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY pool_id, team_name) = 1
