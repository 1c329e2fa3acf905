-- Group tables of the tournament with positions and qualification zone.
WITH valid_payloads AS (
    SELECT payload_id, pool_id, fetched_at, body
    FROM feed_payloads
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.matches') = 'ARRAY'
), latest_payloads AS (
    SELECT * FROM valid_payloads
    QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY fetched_at DESC, payload_id DESC) = 1
), feed_items AS (
    SELECT p.pool_id, p.payload_id, i.idx AS match_no,
           json_extract(p.body, '$.matches[' || (i.idx - 1) || ']') AS m
    FROM latest_payloads p,
         LATERAL (SELECT unnest(range(1, CAST(json_array_length(p.body, '$.matches') AS BIGINT) + 1)) AS idx) i
), feed AS (
    SELECT pool_id, payload_id, CAST(match_no AS INTEGER) AS match_no,
           json_extract_string(m, '$.round') AS round,
           CAST(try_strptime(json_extract_string(m, '$.date'), '%Y-%m-%d') AS DATE) AS match_date,
           json_extract_string(m, '$.time') AS kickoff_time,
           json_extract_string(m, '$.team1') AS team1,
           json_extract_string(m, '$.team2') AS team2,
           TRY_CAST(json_extract_string(m, '$.score.ft[0]') AS INTEGER) AS home_goals,
           TRY_CAST(json_extract_string(m, '$.score.ft[1]') AS INTEGER) AS away_goals,
           CASE WHEN TRY_CAST(json_extract_string(m, '$.score.ft[0]') AS INTEGER) IS NOT NULL
                THEN 'Finalizado' ELSE 'Agendado' END AS status
    FROM feed_items
), aliases AS (
    SELECT pool_id, source, lower(trim(alias)) AS alias_key, min(canonical_name) AS canonical_name
    FROM name_aliases GROUP BY ALL
), roster AS (
    SELECT * FROM team_roster WHERE team_name IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY pool_id, team_name) = 1
), played AS (
    SELECT f.pool_id, coalesce(a1.canonical_name, trim(f.team1)) AS home_team,
           coalesce(a2.canonical_name, trim(f.team2)) AS away_team, f.home_goals, f.away_goals
    FROM feed f
    LEFT JOIN aliases a1 ON a1.pool_id = f.pool_id AND a1.source = 'feed' AND a1.alias_key = lower(trim(f.team1))
    LEFT JOIN aliases a2 ON a2.pool_id = f.pool_id AND a2.source = 'feed' AND a2.alias_key = lower(trim(f.team2))
    WHERE f.home_goals IS NOT NULL AND f.away_goals IS NOT NULL
      AND lower(f.status) IN ('finalizado', 'complete', 'completed')
), sides AS (
    SELECT pool_id, home_team AS team, home_goals AS gf, away_goals AS ga FROM played
    UNION ALL
    SELECT pool_id, away_team, away_goals, home_goals FROM played
), totals AS (
    SELECT pool_id, team, count(*) AS played,
           count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
           count(*) FILTER (WHERE gf < ga) AS losses, sum(gf) AS goals_for, sum(ga) AS goals_against
    FROM sides WHERE team IS NOT NULL GROUP BY pool_id, team
), table_rows AS (
    SELECT r.pool_id, r.group_name, r.team_name,
           CAST(coalesce(t.played, 0) AS BIGINT) AS played, CAST(coalesce(t.wins, 0) AS BIGINT) AS wins,
           CAST(coalesce(t.draws, 0) AS BIGINT) AS draws, CAST(coalesce(t.losses, 0) AS BIGINT) AS losses,
           CAST(coalesce(t.goals_for, 0) AS BIGINT) AS goals_for, CAST(coalesce(t.goals_against, 0) AS BIGINT) AS goals_against
    FROM roster r LEFT JOIN totals t ON t.pool_id = r.pool_id AND t.team = r.team_name
), ranked AS (
    SELECT *, goals_for - goals_against AS goal_difference, 3 * wins + draws AS points,
           CAST(row_number() OVER (PARTITION BY pool_id, group_name
               ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC, wins DESC, team_name) AS INTEGER) AS group_position
    FROM table_rows
)
SELECT pool_id, group_name, group_position, team_name, played, wins, draws, losses, goals_for, goals_against,
       goal_difference, points,
       CASE WHEN group_position <= 2 THEN 'CLASSIFICATION_ZONE' ELSE 'RISK_ZONE' END AS qualification_status
FROM ranked
