-- Scored history and finished feed matches with conformed team names.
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
), history AS (
    SELECT match_id, pool_id, date AS match_date, home_team, away_team, home_score, away_score,
           tournament, city, country, neutral, loaded_at
    FROM match_results
    WHERE date BETWEEN DATE '2018-01-01' AND DATE '2026-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY match_id
        ORDER BY loaded_at DESC, home_score DESC NULLS LAST, away_score DESC NULLS LAST,
                 pool_id DESC, date DESC, home_team DESC, away_team DESC, tournament DESC NULLS LAST,
                 city DESC NULLS LAST, country DESC NULLS LAST, neutral DESC NULLS LAST) = 1
), aliases AS (
    SELECT pool_id, source, lower(trim(alias)) AS alias_key, min(canonical_name) AS canonical_name
    FROM name_aliases GROUP BY ALL
), matches_clean AS (
    SELECT h.match_id, CAST(NULL AS INTEGER) AS feed_match_no, h.pool_id, h.match_date,
           h.tournament AS competition,
           coalesce(ah.canonical_name, trim(h.home_team)) AS home_team,
           coalesce(aa.canonical_name, trim(h.away_team)) AS away_team,
           h.home_score, h.away_score, h.city, h.country, h.neutral, 'historical' AS data_source
    FROM history h
    LEFT JOIN aliases ah ON ah.pool_id = h.pool_id AND ah.source = 'history' AND ah.alias_key = lower(trim(h.home_team))
    LEFT JOIN aliases aa ON aa.pool_id = h.pool_id AND aa.source = 'history' AND aa.alias_key = lower(trim(h.away_team))
    WHERE h.home_score IS NOT NULL AND h.away_score IS NOT NULL
    UNION ALL
    SELECT CAST(NULL AS BIGINT), f.match_no, f.pool_id, f.match_date, 'FIFA World Cup 2026',
           coalesce(ah.canonical_name, trim(f.team1)), coalesce(aa.canonical_name, trim(f.team2)),
           f.home_goals, f.away_goals, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BOOLEAN),
           'worldcup_2026'
    FROM feed f
    LEFT JOIN aliases ah ON ah.pool_id = f.pool_id AND ah.source = 'feed' AND ah.alias_key = lower(trim(f.team1))
    LEFT JOIN aliases aa ON aa.pool_id = f.pool_id AND aa.source = 'feed' AND aa.alias_key = lower(trim(f.team2))
    WHERE f.status = 'Finalizado'
)
SELECT * FROM matches_clean
