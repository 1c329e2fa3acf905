-- Every spelling seen in history and the feed, with its canonical name per pool.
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
), spellings AS (
    SELECT pool_id, 'history' AS source, home_team AS team_name FROM match_results WHERE home_team IS NOT NULL
    UNION SELECT pool_id, 'history', away_team FROM match_results WHERE away_team IS NOT NULL
    UNION SELECT pool_id, 'feed', team1 FROM feed WHERE team1 IS NOT NULL
    UNION SELECT pool_id, 'feed', team2 FROM feed WHERE team2 IS NOT NULL
)
SELECT s.pool_id, s.source, s.team_name, coalesce(a.canonical_name, trim(s.team_name)) AS canonical_name
FROM spellings s
LEFT JOIN aliases a ON a.pool_id = s.pool_id AND a.source = s.source AND a.alias_key = lower(trim(s.team_name))
