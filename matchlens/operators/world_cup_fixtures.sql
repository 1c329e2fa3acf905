-- Upcoming fixtures between known teams, with feed-conformed names.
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
)
SELECT f.pool_id, f.match_no, f.match_date, 'FIFA World Cup 2026' AS competition,
       coalesce(ah.canonical_name, trim(f.team1)) AS home_team,
       coalesce(aa.canonical_name, trim(f.team2)) AS away_team,
       f.status, 'future_fixture' AS data_source
FROM feed f
LEFT JOIN aliases ah ON ah.pool_id = f.pool_id AND ah.source = 'feed' AND ah.alias_key = lower(trim(f.team1))
LEFT JOIN aliases aa ON aa.pool_id = f.pool_id AND aa.source = 'feed' AND aa.alias_key = lower(trim(f.team2))
WHERE lower(f.status) IN ('agendado', 'scheduled')
  AND f.team1 IS NOT NULL AND f.team2 IS NOT NULL
  AND NOT (f.team1 LIKE '%TBD%' OR f.team2 LIKE '%TBD%' OR f.team1 LIKE '%/%' OR f.team2 LIKE '%/%')
  AND NOT (regexp_matches(f.team1, '^[0-9]') OR regexp_matches(f.team2, '^[0-9]'))
