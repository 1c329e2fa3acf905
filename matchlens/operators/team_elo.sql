-- Chronological margin- and competition-weighted Elo per pool, replayed by a recursive query.
WITH RECURSIVE valid_payloads AS (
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
), codes AS (
    SELECT lower(country_name) AS name_key, is_override, min(iso3) AS iso3 FROM country_codes GROUP BY ALL
), dim_country AS (
    SELECT t.pool_id, t.team_name AS country_name, coalesce(o.iso3, c.iso3) AS iso3, true AS is_world_cup_team
    FROM (SELECT DISTINCT pool_id, team_name FROM team_roster WHERE team_name IS NOT NULL) t
    LEFT JOIN codes o ON o.name_key = lower(t.team_name) AND o.is_override
    LEFT JOIN codes c ON c.name_key = lower(t.team_name) AND NOT c.is_override
), elo_inputs AS (
    SELECT pool_id, home_team, away_team,
           25.0 * CASE
               WHEN lower(competition) LIKE '%world cup%' THEN 1.40
               WHEN lower(competition) LIKE '%euro%' THEN 1.20
               WHEN lower(competition) LIKE '%copa américa%' THEN 1.20
               WHEN lower(competition) LIKE '%african cup%' THEN 1.20
               WHEN lower(competition) LIKE '%asian cup%' THEN 1.20
               WHEN lower(competition) LIKE '%qualification%' THEN 1.00
               WHEN lower(competition) LIKE '%nations league%' THEN 0.90
               WHEN lower(competition) LIKE '%friendly%' THEN 0.60
               ELSE 1.00 END::DOUBLE
               * (1.0 + least(abs(home_score - away_score), 4) * 0.15) AS k,
           CASE WHEN home_score > away_score THEN 1.0 WHEN home_score = away_score THEN 0.5 ELSE 0.0 END AS s,
           row_number() OVER (PARTITION BY pool_id
               ORDER BY match_date, CASE data_source WHEN 'historical' THEN 0 ELSE 1 END,
                        coalesce(match_id, feed_match_no), home_team, away_team) AS step
    FROM matches_clean
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
), replay AS (
    SELECT pool_id, CAST(0 AS BIGINT) AS step, MAP {}::MAP(VARCHAR, DOUBLE) AS ratings
    FROM (SELECT DISTINCT pool_id FROM elo_inputs)
    UNION ALL
    SELECT r.pool_id, r.step + 1,
           -- the home update is applied first and the away update second, so a team
           -- listed on both sides ends with the away value, as in a sequential replay
           map_concat(map_concat(r.ratings, MAP {
               m.home_team: coalesce(r.ratings[m.home_team], 1500.0)
                   + m.k * (m.s - 1.0 / (1.0 + pow(10.0, (coalesce(r.ratings[m.away_team], 1500.0)
                                                        - (coalesce(r.ratings[m.home_team], 1500.0) + 35.0)) / 400.0)))
           }), MAP {
               m.away_team: coalesce(r.ratings[m.away_team], 1500.0)
                   - m.k * (m.s - 1.0 / (1.0 + pow(10.0, (coalesce(r.ratings[m.away_team], 1500.0)
                                                        - (coalesce(r.ratings[m.home_team], 1500.0) + 35.0)) / 400.0)))
           })
    FROM replay r JOIN elo_inputs m ON m.pool_id = r.pool_id AND m.step = r.step + 1
), final_ratings AS (
    SELECT pool_id, unnest(map_keys(ratings)) AS team, unnest(map_values(ratings)) AS rating
    FROM replay QUALIFY step = max(step) OVER (PARTITION BY pool_id)
), played AS (
    SELECT pool_id, team, count(*) AS matches_played FROM (
        SELECT pool_id, home_team AS team FROM elo_inputs UNION ALL SELECT pool_id, away_team FROM elo_inputs)
    GROUP BY ALL
), roster_ratings AS (
    SELECT d.pool_id, d.country_name AS team_name, d.iso3,
           round(coalesce(f.rating, 1500.0), 2) AS elo_rating, coalesce(p.matches_played, 0) AS matches_played
    FROM dim_country d
    LEFT JOIN final_ratings f ON f.pool_id = d.pool_id AND f.team = d.country_name
    LEFT JOIN played p ON p.pool_id = d.pool_id AND p.team = d.country_name
)
SELECT pool_id, team_name, iso3, elo_rating, matches_played,
       round(100.0 * (elo_rating - min(elo_rating) OVER (PARTITION BY pool_id))
             / nullif(max(elo_rating) OVER (PARTITION BY pool_id) - min(elo_rating) OVER (PARTITION BY pool_id), 0), 4) AS elo_score
FROM roster_ratings
