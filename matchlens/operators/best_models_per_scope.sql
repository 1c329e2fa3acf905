-- The top five models of each evaluation scope.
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
), team_elo AS (
    SELECT pool_id, team_name, iso3, elo_rating, matches_played,
           round(100.0 * (elo_rating - min(elo_rating) OVER (PARTITION BY pool_id))
                 / nullif(max(elo_rating) OVER (PARTITION BY pool_id) - min(elo_rating) OVER (PARTITION BY pool_id), 0), 4) AS elo_score
    FROM roster_ratings
), team_rows AS (
    SELECT pool_id, match_id, feed_match_no, match_date, competition, data_source, 'home' AS side,
           home_team AS team, away_team AS opponent, home_score AS goals_for, away_score AS goals_against
    FROM matches_clean
    UNION ALL
    SELECT pool_id, match_id, feed_match_no, match_date, competition, data_source, 'away',
           away_team, home_team, away_score, home_score
    FROM matches_clean
), team_match_rows AS (
    SELECT *,
           CAST(goals_for > goals_against AS INTEGER) AS win,
           CAST(goals_for = goals_against AS INTEGER) AS draw,
           CAST(goals_for < goals_against AS INTEGER) AS loss,
           CAST(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS INTEGER) AS points
    FROM team_rows WHERE team IS NOT NULL
), historical_strength AS (
    SELECT pool_id, team,
           count(*) AS matches_played,
           CAST(sum(win) AS BIGINT) AS wins, CAST(sum(draw) AS BIGINT) AS draws, CAST(sum(loss) AS BIGINT) AS losses,
           CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
           CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_difference,
           ((sum(win) * 20000 + count(*)) // (2 * count(*))) / 10000.0 AS win_rate,
           (((3 * sum(win) + sum(draw)) * 20000 + count(*)) // (2 * count(*))) / 10000.0 AS points_per_game
    FROM team_match_rows
    GROUP BY pool_id, team
), recent_strength AS (
    SELECT pool_id, team,
           count(*) AS matches_played,
           CAST(sum(win) AS BIGINT) AS wins, CAST(sum(draw) AS BIGINT) AS draws, CAST(sum(loss) AS BIGINT) AS losses,
           CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
           CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_difference,
           ((sum(win) * 20000 + count(*)) // (2 * count(*))) / 10000.0 AS win_rate,
           (((3 * sum(win) + sum(draw)) * 20000 + count(*)) // (2 * count(*))) / 10000.0 AS points_per_game
    FROM team_match_rows
    WHERE match_date >= DATE '2023-01-01'
    GROUP BY pool_id, team
), ranking_pages AS (
    SELECT pool_id, page_no, page_id, html FROM source_pages
    WHERE kind = 'ranking' AND page_no BETWEEN 1 AND 11
    QUALIFY row_number() OVER (PARTITION BY pool_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
), first_tables AS (
    -- the first <table> of each page, its header texts and its body rows
    SELECT pool_id, page_no,
           string_split(html, '<table')[2] AS tbl,
           list_transform(regexp_extract_all(string_split(html, '<table')[2], '<th(?:\s[^>]*)?>(.*?)</th>', 1),
                          lambda x: trim(regexp_replace(x, '<[^>]*>', '', 'g'))) AS headers
    FROM ranking_pages
), table_rows AS (
    SELECT pool_id, page_no, headers, r.row_no,
           list_transform(regexp_extract_all(r.tr, '<td(?:\s[^>]*)?>(.*?)</td>', 1),
                          lambda x: trim(regexp_replace(x, '<[^>]*>', '', 'g'))) AS cells
    FROM first_tables,
         LATERAL (SELECT unnest(regexp_extract_all(coalesce(tbl, ''), '<tr(?:\s[^>]*)?>(.*?)</tr>', 1)) AS tr,
                         generate_subscripts(regexp_extract_all(coalesce(tbl, ''), '<tr(?:\s[^>]*)?>(.*?)</tr>', 1), 1) AS row_no) r
), ranking_cells AS (
    SELECT pool_id, page_no, row_no,
           cells[list_position(headers, 'P')] AS p,
           cells[list_position(headers, 'Equipe')] AS equipe,
           cells[list_position(headers, 'Pontos')] AS pontos,
           list_position(headers, 'P') IS NOT NULL AND list_position(headers, 'Equipe') IS NOT NULL
               AND list_position(headers, 'Pontos') IS NOT NULL AS has_headers
    FROM table_rows WHERE len(cells) > 0
), complete_rows AS (
    SELECT * FROM ranking_cells
    WHERE has_headers AND coalesce(p, '') <> '' AND coalesce(equipe, '') <> '' AND coalesce(pontos, '') <> ''
), good_pages AS (
    SELECT DISTINCT pool_id, page_no FROM complete_rows
), stops AS (
    SELECT r.pool_id, min(r.page_no) AS stop_page FROM ranking_pages r
    LEFT JOIN good_pages g ON g.pool_id = r.pool_id AND g.page_no = r.page_no
    WHERE g.page_no IS NULL GROUP BY r.pool_id
), ranking_aliases AS (
    SELECT pool_id, lower(trim(alias)) AS alias_key, min(canonical_name) AS canonical_name
    FROM name_aliases WHERE source = 'ranking' GROUP BY ALL
), ranking AS (
    SELECT c.pool_id, TRY_CAST(c.p AS INTEGER) AS fifa_rank, c.equipe AS team_name_pt,
           TRY_CAST(c.pontos AS DOUBLE) AS fifa_points, coalesce(a.canonical_name, c.equipe) AS team_name
    FROM complete_rows c
    LEFT JOIN stops s ON s.pool_id = c.pool_id
    LEFT JOIN ranking_aliases a ON a.pool_id = c.pool_id AND a.alias_key = lower(c.equipe)
    WHERE s.stop_page IS NULL OR c.page_no < s.stop_page
    QUALIFY row_number() OVER (PARTITION BY c.pool_id, TRY_CAST(c.p AS INTEGER) ORDER BY c.page_no, c.row_no) = 1
), best AS (
    SELECT pool_id, team_name, min(fifa_rank) AS fifa_rank FROM ranking GROUP BY ALL
), team_ranking AS (
    SELECT d.pool_id, d.country_name AS team_name, d.iso3, b.fifa_rank, r.fifa_points
    FROM dim_country d
    LEFT JOIN best b ON b.pool_id = d.pool_id AND b.team_name = d.country_name
    LEFT JOIN ranking r ON r.pool_id = b.pool_id AND r.fifa_rank = b.fifa_rank
), squad_pages AS (
    SELECT pool_id, html FROM source_pages WHERE kind = 'squad'
    QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY fetched_at DESC, page_id DESC) = 1
), squad_rows AS (
    SELECT pool_id, r.row_no,
           list_transform(regexp_extract_all(r.tr, '<td(?:\s[^>]*)?>(.*?)</td>', 1),
                          lambda x: trim(regexp_replace(x, '<[^>]*>', '', 'g'))) AS cells
    FROM squad_pages,
         LATERAL (SELECT unnest(regexp_extract_all(coalesce(string_split(html, '<table')[3], ''), '<tr(?:\s[^>]*)?>(.*?)</tr>', 1)) AS tr,
                         generate_subscripts(regexp_extract_all(coalesce(string_split(html, '<table')[3], ''), '<tr(?:\s[^>]*)?>(.*?)</tr>', 1), 1) AS row_no) r
), squads AS (
    SELECT pool_id, row_no, cells[1] AS team_name, TRY_CAST(cells[2] AS INTEGER) AS players_count,
           TRY_CAST(cells[3] AS DOUBLE) AS avg_age, cells[4] AS market_value_text, cells[5] AS avg_market_value_text,
           -- money: drop the euro sign, first run of digits and dots, scale by bn / m / k
           TRY_CAST(nullif(regexp_extract(replace(cells[4], '€', ''), '([0-9.]+)', 1), '') AS DOUBLE)
             * CASE WHEN contains(cells[4], 'bn') THEN 1e9 WHEN contains(cells[4], 'm') THEN 1e6
                    WHEN contains(cells[4], 'k') THEN 1e3 ELSE 1.0 END AS market_value_eur
    FROM squad_rows WHERE len(cells) > 0
    QUALIFY row_number() OVER (PARTITION BY pool_id, cells[1] ORDER BY row_no) = 1
), squad_aliases AS (
    SELECT pool_id, lower(trim(alias)) AS alias_key, min(canonical_name) AS canonical_name
    FROM name_aliases WHERE source = 'squad' GROUP BY ALL
), conformed AS (
    SELECT s.*, coalesce(a.canonical_name, trim(s.team_name)) AS conformed_name
    FROM squads s LEFT JOIN squad_aliases a ON a.pool_id = s.pool_id AND a.alias_key = lower(trim(s.team_name))
    QUALIFY row_number() OVER (PARTITION BY s.pool_id, conformed_name ORDER BY s.row_no) = 1
), team_market_value AS (
    SELECT d.pool_id, d.country_name AS team_name, d.iso3, c.players_count, c.avg_age, c.market_value_text,
           c.market_value_eur, CASE WHEN c.players_count <> 0 THEN c.market_value_eur / c.players_count END AS avg_market_value_eur
    FROM dim_country d LEFT JOIN conformed c ON c.pool_id = d.pool_id AND c.conformed_name = d.country_name
), weather AS (
    SELECT geonameid, start_date, end_date,
           CASE WHEN json_valid(body) THEN list_avg(TRY_CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[])) END AS avg_temperature,
           CASE WHEN json_valid(body) THEN list_avg(TRY_CAST(json_extract(body, '$.daily.relative_humidity_2m_mean') AS DOUBLE[])) END AS avg_humidity
    FROM climate_payloads WHERE kind = 'weather'
    QUALIFY row_number() OVER (PARTITION BY geonameid, start_date, end_date ORDER BY request_id DESC) = 1
), elevation AS (
    SELECT geonameid,
           CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.elevation[0]') AS DOUBLE) END AS elevation_meters
    FROM climate_payloads WHERE kind = 'elevation'
    QUALIFY row_number() OVER (PARTITION BY geonameid ORDER BY request_id DESC) = 1
), city_environment AS (
    SELECT g.geonameid, g.name AS city_name, g.country_code,
           w.avg_temperature AS avg_temperature_annual, w.avg_humidity AS avg_humidity_annual, e.elevation_meters
    FROM gazetteer_rows g
    LEFT JOIN weather w ON w.geonameid = g.geonameid AND w.start_date = DATE '2023-01-01' AND w.end_date = DATE '2023-12-31'
    LEFT JOIN elevation e ON e.geonameid = g.geonameid
    WHERE g.geonameid IN (SELECT geonameid FROM climate_payloads)
), iso AS (
    SELECT iso2, min(iso3) AS iso3 FROM country_codes GROUP BY iso2
), top_cities AS (
    SELECT i.iso3, g.geonameid
    FROM gazetteer_rows g JOIN iso i ON i.iso2 = g.country_code
    WHERE i.iso3 IN (SELECT iso3 FROM dim_country WHERE iso3 IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY i.iso3 ORDER BY g.population DESC, g.geonameid) <= 10
), per_country AS (
    SELECT t.iso3, avg(c.avg_temperature_annual) AS avg_temperature_annual,
           avg(c.avg_humidity_annual) AS avg_humidity_annual, avg(c.elevation_meters) AS avg_elevation_meters,
           min(c.elevation_meters) AS min_elevation_meters, max(c.elevation_meters) AS max_elevation_meters,
           count(*) AS cities_used
    FROM top_cities t JOIN city_environment c ON c.geonameid = t.geonameid
    GROUP BY t.iso3
), team_environment_profile AS (
    SELECT d.pool_id, d.country_name AS team_name, d.iso3, p.avg_temperature_annual, p.avg_humidity_annual,
           p.avg_elevation_meters, p.min_elevation_meters, p.max_elevation_meters, coalesce(p.cities_used, 0) AS cities_used
    FROM dim_country d LEFT JOIN per_country p ON p.iso3 = d.iso3
), envelopes AS (
    SELECT indicator_code, body FROM indicator_payloads
    WHERE json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 2
      AND json_type(body, '$[1]') = 'ARRAY'
), observations AS (
    SELECT indicator_code, unnest(json_extract(body, '$[1][*]')) AS o FROM envelopes
), indicator_rows AS (
    SELECT DISTINCT json_extract_string(o, '$.countryiso3code') AS iso3,
           json_extract_string(o, '$.country.value') AS country_name_api,
           indicator_code,
           CASE indicator_code WHEN 'NY.GDP.MKTP.CD' THEN 'gdp_current_usd'
                               WHEN 'NY.GDP.PCAP.CD' THEN 'gdp_per_capita_current_usd'
                               WHEN 'SP.POP.TOTL' THEN 'population_total'
                               WHEN 'SP.DYN.LE00.IN' THEN 'life_expectancy' END AS indicator_name,
           TRY_CAST(json_extract_string(o, '$.date') AS INTEGER) AS year,
           TRY_CAST(json_extract_string(o, '$.value') AS DOUBLE) AS value
    FROM observations
    WHERE TRY_CAST(json_extract_string(o, '$.value') AS DOUBLE) IS NOT NULL
      AND trim(coalesce(json_extract_string(o, '$.countryiso3code'), '')) <> ''
      AND json_extract_string(o, '$.countryiso3code') IN (SELECT iso3 FROM team_roster WHERE iso3 IS NOT NULL)
), latest_rows AS (
    SELECT * FROM indicator_rows
    QUALIFY row_number() OVER (PARTITION BY iso3, indicator_name ORDER BY year DESC, value DESC) = 1
), latest_indicators AS (
    SELECT iso3, (SELECT max(country_name_api) FROM indicator_rows r WHERE r.iso3 = l.iso3) AS country_name_api,
           max(value) FILTER (WHERE indicator_name = 'gdp_current_usd') AS gdp_current_usd,
           max(value) FILTER (WHERE indicator_name = 'gdp_per_capita_current_usd') AS gdp_per_capita_current_usd,
           max(value) FILTER (WHERE indicator_name = 'population_total') AS population_total,
           max(value) FILTER (WHERE indicator_name = 'life_expectancy') AS life_expectancy,
           max(year) FILTER (WHERE indicator_name = 'gdp_current_usd') AS gdp_year,
           max(year) FILTER (WHERE indicator_name = 'gdp_per_capita_current_usd') AS gdp_per_capita_year,
           max(year) FILTER (WHERE indicator_name = 'population_total') AS population_year,
           max(year) FILTER (WHERE indicator_name = 'life_expectancy') AS life_expectancy_year
    FROM latest_rows l GROUP BY iso3
), team_country_indicators AS (
    SELECT d.pool_id, d.country_name AS team_name, d.iso3, l.gdp_current_usd, l.gdp_per_capita_current_usd,
           l.population_total, l.life_expectancy, l.gdp_year, l.gdp_per_capita_year, l.population_year,
           l.life_expectancy_year
    FROM dim_country d LEFT JOIN latest_indicators l ON l.iso3 = d.iso3
), latest_hdi AS (
    SELECT code AS iso3, entity AS country_name_api, CAST(year AS INTEGER) AS year, CAST(hdi AS DOUBLE) AS hdi
    FROM hdi_rows WHERE code IS NOT NULL AND hdi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY year DESC, hdi DESC, entity DESC) = 1
), team_hdi AS (
    SELECT d.pool_id, d.country_name AS team_name, d.iso3, h.hdi, h.year AS hdi_year
    FROM dim_country d LEFT JOIN latest_hdi h ON h.iso3 = d.iso3
), strength_inputs AS (
    SELECT d.pool_id, d.country_name AS team_name, d.iso3,
           r.points_per_game AS recent_ppg, h.points_per_game AS historical_ppg, m.market_value_eur,
           k.fifa_rank, k.fifa_points, e.elo_rating, e.elo_score,
           abs(coalesce(v.avg_elevation_meters, 0.0) - 500.0) AS altitude_gap,
           coalesce(c.gdp_per_capita_current_usd, 0.0) AS gdp_pc, coalesce(t.hdi, 0.0) AS hdi_0,
           coalesce(c.life_expectancy, 0.0) AS life_0
    FROM dim_country d
    LEFT JOIN recent_strength r ON r.pool_id = d.pool_id AND r.team = d.country_name
    LEFT JOIN historical_strength h ON h.pool_id = d.pool_id AND h.team = d.country_name
    LEFT JOIN team_market_value m ON m.pool_id = d.pool_id AND m.team_name = d.country_name
    LEFT JOIN team_ranking k ON k.pool_id = d.pool_id AND k.team_name = d.country_name
    LEFT JOIN team_elo e ON e.pool_id = d.pool_id AND e.team_name = d.country_name
    LEFT JOIN team_environment_profile v ON v.pool_id = d.pool_id AND v.team_name = d.country_name
    LEFT JOIN team_country_indicators c ON c.pool_id = d.pool_id AND c.team_name = d.country_name
    LEFT JOIN team_hdi t ON t.pool_id = d.pool_id AND t.team_name = d.country_name
), strength_scores AS (
    SELECT *,
           100.0 * (recent_ppg - min(recent_ppg) OVER w) / nullif(max(recent_ppg) OVER w - min(recent_ppg) OVER w, 0) AS recent_score,
           100.0 * (historical_ppg - min(historical_ppg) OVER w) / nullif(max(historical_ppg) OVER w - min(historical_ppg) OVER w, 0) AS historical_score,
           100.0 * (market_value_eur - min(market_value_eur) OVER w) / nullif(max(market_value_eur) OVER w - min(market_value_eur) OVER w, 0) AS market_score,
           100.0 * (fifa_points - min(fifa_points) OVER w) / nullif(max(fifa_points) OVER w - min(fifa_points) OVER w, 0) AS fifa_score,
           100.0 * (1.0 - altitude_gap / nullif(max(altitude_gap) OVER w, 0)) AS environment_score,
           coalesce(100.0 * (gdp_pc - min(gdp_pc) OVER w) / nullif(max(gdp_pc) OVER w - min(gdp_pc) OVER w, 0), 0.0) * 0.40 + coalesce(100.0 * (hdi_0 - min(hdi_0) OVER w) / nullif(max(hdi_0) OVER w - min(hdi_0) OVER w, 0), 0.0) * 0.40
               + coalesce(100.0 * (life_0 - min(life_0) OVER w) / nullif(max(life_0) OVER w - min(life_0) OVER w, 0), 0.0) * 0.20 AS socioeconomic_score
    FROM strength_inputs
    WINDOW w AS (PARTITION BY pool_id)
), team_strength_score AS (
    SELECT pool_id, team_name, iso3, recent_ppg, historical_ppg, market_value_eur, fifa_rank, fifa_points,
           elo_rating, recent_score, market_score, historical_score, fifa_score, environment_score, elo_score,
           socioeconomic_score,
           coalesce(elo_score, 0.0) * 0.45 + coalesce(fifa_score, 0.0) * 0.23 + coalesce(recent_score, 0.0) * 0.15
               + coalesce(market_score, 0.0) * 0.10 + coalesce(historical_score, 0.0) * 0.05
               + coalesce(environment_score, 0.0) * 0.01 + coalesce(socioeconomic_score, 0.0) * 0.01
               AS team_strength_score
    FROM strength_scores
), rates AS (
    SELECT pool_id, team AS team_name, count(*) AS matches_played, avg(goals_for) AS gf_pg, avg(goals_against) AS ga_pg
    FROM team_match_rows GROUP BY ALL
), profile_inputs AS (
    SELECT d.pool_id, d.country_name AS team_name, d.iso3, coalesce(r.matches_played, 0) AS matches_played,
           r.gf_pg AS goals_for_per_game, r.ga_pg AS goals_against_per_game,
           coalesce(r.gf_pg, 0.0) AS gf0, coalesce(r.ga_pg, 0.0) AS ga0,
           s.team_strength_score, e.elo_rating, e.elo_score
    FROM dim_country d
    LEFT JOIN rates r ON r.pool_id = d.pool_id AND r.team_name = d.country_name
    LEFT JOIN team_strength_score s ON s.pool_id = d.pool_id AND s.team_name = d.country_name
    LEFT JOIN team_elo e ON e.pool_id = d.pool_id AND e.team_name = d.country_name
), profile_scores AS (
    SELECT *, 100.0 * (gf0 - min(gf0) OVER w) / nullif(max(gf0) OVER w - min(gf0) OVER w, 0) AS goals_for_score,
           100.0 * (max(ga0) OVER w - ga0) / nullif(max(ga0) OVER w - min(ga0) OVER w, 0) AS goals_against_score
    FROM profile_inputs WINDOW w AS (PARTITION BY pool_id)
), team_goal_profile AS (
    SELECT pool_id, team_name, iso3, matches_played, goals_for_per_game, goals_against_per_game, goals_for_score,
           goals_against_score, team_strength_score, elo_rating, elo_score,
           0.5 * coalesce(goals_for_score, 0.0) + 0.3 * coalesce(team_strength_score, 0.0) + 0.2 * coalesce(elo_score, 0.0) AS attack_score,
           0.5 * coalesce(goals_against_score, 0.0) + 0.3 * coalesce(team_strength_score, 0.0) + 0.2 * coalesce(elo_score, 0.0) AS defense_score
    FROM profile_scores
), backtest AS (
    SELECT m.pool_id, m.match_id, m.feed_match_no, m.data_source, m.match_date, m.home_team, m.away_team,
           m.home_score, m.away_score,
           CASE WHEN m.home_score > m.away_score THEN 'HOME_WIN' WHEN m.home_score < m.away_score THEN 'AWAY_WIN'
                ELSE 'DRAW' END AS actual_result,
           h.recent_score AS home_recent,
           h.market_score AS home_market,
           h.historical_score AS home_historical,
           h.fifa_score AS home_fifa,
           h.elo_score AS home_elo,
           h.environment_score AS home_environment,
           h.socioeconomic_score AS home_socioeconomic,
           ph.attack_score AS home_attack,
           ph.defense_score AS home_defense,
           a.recent_score AS away_recent,
           a.market_score AS away_market,
           a.historical_score AS away_historical,
           a.fifa_score AS away_fifa,
           a.elo_score AS away_elo,
           a.environment_score AS away_environment,
           a.socioeconomic_score AS away_socioeconomic,
           pa.attack_score AS away_attack,
           pa.defense_score AS away_defense
    FROM matches_clean m
    JOIN team_strength_score h ON h.pool_id = m.pool_id AND h.team_name = m.home_team
    JOIN team_strength_score a ON a.pool_id = m.pool_id AND a.team_name = m.away_team
    LEFT JOIN team_goal_profile ph ON ph.pool_id = m.pool_id AND ph.team_name = m.home_team
    LEFT JOIN team_goal_profile pa ON pa.pool_id = m.pool_id AND pa.team_name = m.away_team
), raw_weights AS (
    SELECT model_id, model_name, model_family, description,
           probability_scale, draw_base, draw_diff_divisor, draw_floor,
           coalesce(weights['recent'], 0.0) AS r, coalesce(weights['market'], 0.0) AS m,
           coalesce(weights['historical'], 0.0) AS h, coalesce(weights['fifa'], 0.0) AS f,
           coalesce(weights['elo'], 0.0) AS e, coalesce(weights['environment'], 0.0) AS v,
           coalesce(weights['socioeconomic'], 0.0) AS s
    FROM lab_models
), model_candidates AS (
    SELECT model_id, model_name, model_family, description,
           probability_scale, draw_base, draw_diff_divisor, draw_floor,
           r / (r + m + h + f + e + v + s) AS weight_recent,
           m / (r + m + h + f + e + v + s) AS weight_market,
           h / (r + m + h + f + e + v + s) AS weight_historical,
           f / (r + m + h + f + e + v + s) AS weight_fifa,
           e / (r + m + h + f + e + v + s) AS weight_elo,
           v / (r + m + h + f + e + v + s) AS weight_environment,
           s / (r + m + h + f + e + v + s) AS weight_socioeconomic
    FROM raw_weights
), product AS (
    SELECT c.model_id, c.model_name, b.pool_id, b.match_id, b.feed_match_no, b.data_source, b.match_date,
           b.home_team, b.away_team, b.home_score, b.away_score, b.actual_result,
           c.probability_scale, c.draw_base, c.draw_diff_divisor, c.draw_floor,
           (c.weight_recent * coalesce(b.home_recent, 0.0) + c.weight_market * coalesce(b.home_market, 0.0) + c.weight_historical * coalesce(b.home_historical, 0.0) + c.weight_fifa * coalesce(b.home_fifa, 0.0) + c.weight_elo * coalesce(b.home_elo, 0.0) + c.weight_environment * coalesce(b.home_environment, 0.0) + c.weight_socioeconomic * coalesce(b.home_socioeconomic, 0.0)) - (c.weight_recent * coalesce(b.away_recent, 0.0) + c.weight_market * coalesce(b.away_market, 0.0) + c.weight_historical * coalesce(b.away_historical, 0.0) + c.weight_fifa * coalesce(b.away_fifa, 0.0) + c.weight_elo * coalesce(b.away_elo, 0.0) + c.weight_environment * coalesce(b.away_environment, 0.0) + c.weight_socioeconomic * coalesce(b.away_socioeconomic, 0.0)) AS d,
           CAST(1.45 AS DOUBLE) * (CAST(0.7 AS DOUBLE) + (CASE WHEN coalesce(b.home_attack, 0.0) = 0 THEN 50.0 ELSE b.home_attack END / CAST(100 AS DOUBLE)) * CAST(0.6 AS DOUBLE)) * (CAST(1.3 AS DOUBLE) - (CASE WHEN coalesce(b.away_defense, 0.0) = 0 THEN 50.0 ELSE b.away_defense END / CAST(100 AS DOUBLE)) * CAST(0.6 AS DOUBLE)) AS home_base,
           CAST(1.15 AS DOUBLE) * (CAST(0.7 AS DOUBLE) + (CASE WHEN coalesce(b.away_attack, 0.0) = 0 THEN 50.0 ELSE b.away_attack END / CAST(100 AS DOUBLE)) * CAST(0.6 AS DOUBLE)) * (CAST(1.3 AS DOUBLE) - (CASE WHEN coalesce(b.home_defense, 0.0) = 0 THEN 50.0 ELSE b.home_defense END / CAST(100 AS DOUBLE)) * CAST(0.6 AS DOUBLE)) AS away_base
    FROM backtest b CROSS JOIN model_candidates c
), product_probs AS (
    SELECT *, 1.0 / (1.0 + pow(10.0, -d / probability_scale)) AS e,
           greatest(draw_base - least(abs(d) / draw_diff_divisor, draw_base - draw_floor), draw_floor) AS dr
    FROM product
), product_forecast AS (
    SELECT *, e * (1.0 - dr) AS ph, dr AS px, (1.0 - e) * (1.0 - dr) AS pa,
           CAST(coalesce(round(TRY_CAST(CAST(least(greatest(home_base * least(greatest(1.0 + d / CAST(250 AS DOUBLE), CAST(0.8 AS DOUBLE)), CAST(1.2 AS DOUBLE)), CAST(0.25 AS DOUBLE)), CAST(3.2 AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 3), round(least(greatest(home_base * least(greatest(1.0 + d / CAST(250 AS DOUBLE), CAST(0.8 AS DOUBLE)), CAST(1.2 AS DOUBLE)), CAST(0.25 AS DOUBLE)), CAST(3.2 AS DOUBLE)), 3)) AS DOUBLE) AS home_xg,
           CAST(coalesce(round(TRY_CAST(CAST(least(greatest(away_base * least(greatest(1.0 - d / CAST(250 AS DOUBLE), CAST(0.8 AS DOUBLE)), CAST(1.2 AS DOUBLE)), CAST(0.25 AS DOUBLE)), CAST(3.0 AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 3), round(least(greatest(away_base * least(greatest(1.0 - d / CAST(250 AS DOUBLE), CAST(0.8 AS DOUBLE)), CAST(1.2 AS DOUBLE)), CAST(0.25 AS DOUBLE)), CAST(3.0 AS DOUBLE)), 3)) AS DOUBLE) AS away_xg
    FROM product_probs
), product_rows AS (
    SELECT *, CAST(coalesce(round(TRY_CAST(CAST(d AS VARCHAR) AS DECIMAL(38, 18)), 4), round(d, 4)) AS DOUBLE) AS strength_diff, CAST(coalesce(round(TRY_CAST(CAST(ph AS VARCHAR) AS DECIMAL(38, 18)), 4), round(ph, 4)) AS DOUBLE) AS home_win_prob, CAST(coalesce(round(TRY_CAST(CAST(px AS VARCHAR) AS DECIMAL(38, 18)), 4), round(px, 4)) AS DOUBLE) AS draw_prob,
           CAST(coalesce(round(TRY_CAST(CAST(pa AS VARCHAR) AS DECIMAL(38, 18)), 4), round(pa, 4)) AS DOUBLE) AS away_win_prob,
           CASE WHEN ph >= px AND ph >= pa THEN 'HOME_WIN' WHEN px >= pa THEN 'DRAW' ELSE 'AWAY_WIN' END AS predicted_result,
           CAST(coalesce(round(TRY_CAST(CAST(greatest(ph, px, pa) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2), round(greatest(ph, px, pa) * 100.0, 2)) AS DOUBLE) AS prediction_confidence,
           CAST(list_position(list_transform(range(0, 7), lambda k: exp(-home_xg) * pow(home_xg, k) / factorial(CAST(k AS INTEGER))), list_max(list_transform(range(0, 7), lambda k: exp(-home_xg) * pow(home_xg, k) / factorial(CAST(k AS INTEGER))))) - 1 AS INTEGER) AS predicted_home_goals, CAST(list_position(list_transform(range(0, 7), lambda k: exp(-away_xg) * pow(away_xg, k) / factorial(CAST(k AS INTEGER))), list_max(list_transform(range(0, 7), lambda k: exp(-away_xg) * pow(away_xg, k) / factorial(CAST(k AS INTEGER))))) - 1 AS INTEGER) AS predicted_away_goals
    FROM product_forecast
), model_predictions AS (
    SELECT model_id, model_name, pool_id, match_id, feed_match_no, data_source, match_date, home_team, away_team,
           home_score, away_score, actual_result, strength_diff,
           home_win_prob, draw_prob, away_win_prob, predicted_result, prediction_confidence, home_xg, away_xg,
           predicted_home_goals, predicted_away_goals,
           CAST(predicted_result = actual_result AS DOUBLE) AS result_hit,
           CAST((CASE WHEN predicted_home_goals > predicted_away_goals THEN 'HOME_WIN'
                      WHEN predicted_home_goals < predicted_away_goals THEN 'AWAY_WIN' ELSE 'DRAW' END) = actual_result AS DOUBLE) AS score_result_hit,
           CAST(predicted_home_goals = home_score AND predicted_away_goals = away_score AS DOUBLE) AS score_hit,
           CAST(actual_result = 'DRAW' AS DOUBLE) AS actual_draw,
           CASE WHEN actual_result = 'DRAW' THEN CAST(predicted_result = actual_result AS DOUBLE) END AS draw_hit,
           CASE WHEN actual_result <> 'DRAW' THEN CAST(predicted_result = actual_result AS DOUBLE) END AS winner_hit_non_draw,
           CAST(abs(predicted_home_goals - home_score) + abs(predicted_away_goals - away_score) AS DOUBLE) AS goal_mae,
           CAST(abs((predicted_home_goals - predicted_away_goals) - (home_score - away_score)) AS DOUBLE) AS goal_diff_mae,
           CASE actual_result WHEN 'HOME_WIN' THEN home_win_prob WHEN 'DRAW' THEN draw_prob ELSE away_win_prob END AS actual_result_probability,
           -ln(least(greatest(CASE actual_result WHEN 'HOME_WIN' THEN home_win_prob WHEN 'DRAW' THEN draw_prob ELSE away_win_prob END,
                              CAST(0.0001 AS DOUBLE)), CAST(0.9999 AS DOUBLE))) AS log_loss,
           pow(home_win_prob - CAST(actual_result = 'HOME_WIN' AS DOUBLE), 2)
             + pow(draw_prob - CAST(actual_result = 'DRAW' AS DOUBLE), 2)
             + pow(away_win_prob - CAST(actual_result = 'AWAY_WIN' AS DOUBLE), 2) AS brier_score
    FROM product_rows
), scoped AS (
    SELECT 'all_matches' AS evaluation_scope, * FROM model_predictions
    UNION ALL
    SELECT data_source, * FROM model_predictions WHERE data_source IN ('historical', 'worldcup_2026')
), summary AS (
    SELECT evaluation_scope, model_id, min(model_name) AS model_name, count(*) AS matches_evaluated,
           CAST(sum(actual_draw) AS BIGINT) AS draw_matches,
           CAST(coalesce(round(TRY_CAST(CAST(avg(result_hit) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2), round(avg(result_hit) * 100.0, 2)) AS DOUBLE) AS result_accuracy, CAST(coalesce(round(TRY_CAST(CAST(avg(score_result_hit) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2), round(avg(score_result_hit) * 100.0, 2)) AS DOUBLE) AS result_accuracy_from_score,
           CAST(coalesce(round(TRY_CAST(CAST(avg(winner_hit_non_draw) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2), round(avg(winner_hit_non_draw) * 100.0, 2)) AS DOUBLE) AS winner_accuracy_non_draw, CAST(coalesce(round(TRY_CAST(CAST(avg(draw_hit) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2), round(avg(draw_hit) * 100.0, 2)) AS DOUBLE) AS draw_accuracy,
           CAST(coalesce(round(TRY_CAST(CAST(avg(score_hit) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2), round(avg(score_hit) * 100.0, 2)) AS DOUBLE) AS exact_score_accuracy,
           CAST(coalesce(round(TRY_CAST(CAST(avg(goal_mae) AS VARCHAR) AS DECIMAL(38, 18)), 3), round(avg(goal_mae), 3)) AS DOUBLE) AS avg_goal_mae, CAST(coalesce(round(TRY_CAST(CAST(avg(goal_diff_mae) AS VARCHAR) AS DECIMAL(38, 18)), 3), round(avg(goal_diff_mae), 3)) AS DOUBLE) AS avg_goal_diff_mae,
           CAST(coalesce(round(TRY_CAST(CAST(avg(log_loss) AS VARCHAR) AS DECIMAL(38, 18)), 4), round(avg(log_loss), 4)) AS DOUBLE) AS avg_log_loss, CAST(coalesce(round(TRY_CAST(CAST(avg(brier_score) AS VARCHAR) AS DECIMAL(38, 18)), 4), round(avg(brier_score), 4)) AS DOUBLE) AS avg_brier_score,
           CAST(coalesce(round(TRY_CAST(CAST(avg(prediction_confidence) AS VARCHAR) AS DECIMAL(38, 18)), 2), round(avg(prediction_confidence), 2)) AS DOUBLE) AS avg_prediction_confidence
    FROM scoped GROUP BY evaluation_scope, model_id
), summary_ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY evaluation_scope
           ORDER BY result_accuracy DESC NULLS LAST, avg_log_loss NULLS LAST, avg_goal_mae NULLS LAST, model_id) AS INTEGER) AS performance_rank
    FROM summary
), ablation AS (
    SELECT p.comparison_label, b.evaluation_scope, p.base_model_id, p.model_id AS variant_model_id,
           b.result_accuracy AS base_result_accuracy, v.result_accuracy AS variant_result_accuracy, CAST(coalesce(round(TRY_CAST(CAST(v.result_accuracy - b.result_accuracy AS VARCHAR) AS DECIMAL(38, 18)), 2), round(v.result_accuracy - b.result_accuracy, 2)) AS DOUBLE) AS delta_result_accuracy,
           b.exact_score_accuracy AS base_exact_score_accuracy, v.exact_score_accuracy AS variant_exact_score_accuracy, CAST(coalesce(round(TRY_CAST(CAST(v.exact_score_accuracy - b.exact_score_accuracy AS VARCHAR) AS DECIMAL(38, 18)), 2), round(v.exact_score_accuracy - b.exact_score_accuracy, 2)) AS DOUBLE) AS delta_exact_score_accuracy,
           b.avg_goal_mae AS base_avg_goal_mae, v.avg_goal_mae AS variant_avg_goal_mae, CAST(coalesce(round(TRY_CAST(CAST(v.avg_goal_mae - b.avg_goal_mae AS VARCHAR) AS DECIMAL(38, 18)), 3), round(v.avg_goal_mae - b.avg_goal_mae, 3)) AS DOUBLE) AS delta_avg_goal_mae,
           b.avg_log_loss AS base_avg_log_loss, v.avg_log_loss AS variant_avg_log_loss, CAST(coalesce(round(TRY_CAST(CAST(v.avg_log_loss - b.avg_log_loss AS VARCHAR) AS DECIMAL(38, 18)), 4), round(v.avg_log_loss - b.avg_log_loss, 4)) AS DOUBLE) AS delta_avg_log_loss,
           b.avg_brier_score AS base_avg_brier_score, v.avg_brier_score AS variant_avg_brier_score, CAST(coalesce(round(TRY_CAST(CAST(v.avg_brier_score - b.avg_brier_score AS VARCHAR) AS DECIMAL(38, 18)), 4), round(v.avg_brier_score - b.avg_brier_score, 4)) AS DOUBLE) AS delta_avg_brier_score
    FROM lab_models p
    JOIN summary_ranked b ON b.model_id = p.base_model_id
    JOIN summary_ranked v ON v.model_id = p.model_id AND v.evaluation_scope = b.evaluation_scope
    WHERE p.base_model_id IS NOT NULL
), ablation_flags AS (
    SELECT *, delta_result_accuracy > 0 AS accuracy_improved, delta_exact_score_accuracy > 0 AS exact_score_improved,
           delta_avg_goal_mae < 0 AS goal_mae_improved, delta_avg_log_loss < 0 AS log_loss_improved
    FROM ablation
)
SELECT evaluation_scope, performance_rank, model_id, model_name, result_accuracy, avg_log_loss, avg_goal_mae
FROM summary_ranked WHERE performance_rank <= 5
