-- Round number of each group match, two matches per round within a group.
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
), conformed AS (
    SELECT f.*, coalesce(a1.canonical_name, trim(f.team1)) AS home_team, coalesce(a2.canonical_name, trim(f.team2)) AS away_team
    FROM feed f
    LEFT JOIN aliases a1 ON a1.pool_id = f.pool_id AND a1.source = 'feed' AND a1.alias_key = lower(trim(f.team1))
    LEFT JOIN aliases a2 ON a2.pool_id = f.pool_id AND a2.source = 'feed' AND a2.alias_key = lower(trim(f.team2))
), grouped AS (
    SELECT c.pool_id, c.match_no, c.match_date, c.kickoff_time, coalesce(r1.group_name, r2.group_name) AS group_name,
           c.team1 || ' x ' || c.team2 AS match_label
    FROM conformed c
    LEFT JOIN roster r1 ON r1.pool_id = c.pool_id AND r1.team_name = c.home_team
    LEFT JOIN roster r2 ON r2.pool_id = c.pool_id AND r2.team_name = c.away_team
    WHERE coalesce(r1.group_name, r2.group_name) IS NOT NULL
), numbered AS (
    SELECT *, CAST(ceil(row_number() OVER (PARTITION BY pool_id, group_name
                     ORDER BY match_date, kickoff_time NULLS LAST, match_label) / 2.0) AS INTEGER) AS round_number
    FROM grouped
)
SELECT pool_id, match_no, group_name, 'Grupo ' || group_name AS group_label, match_label, round_number,
       CAST(round_number AS VARCHAR) || 'ª Rodada' AS round_label
FROM numbered
