-- Tournament table on raw feed names over finished feed matches.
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
), sides AS (
    SELECT pool_id, team1 AS team, home_goals AS gf, away_goals AS ga FROM feed WHERE status = 'Finalizado'
    UNION ALL
    SELECT pool_id, team2, away_goals, home_goals FROM feed WHERE status = 'Finalizado'
)
SELECT pool_id, team AS selecao, count(*) AS jogos,
       CAST(count(*) FILTER (WHERE gf > ga) AS BIGINT) AS vitorias,
       CAST(count(*) FILTER (WHERE gf = ga) AS BIGINT) AS empates,
       CAST(count(*) FILTER (WHERE gf < ga) AS BIGINT) AS derrotas,
       CAST(sum(gf) AS BIGINT) AS gols_pro, CAST(sum(ga) AS BIGINT) AS gols_contra,
       CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS pontos,
       CAST(sum(gf) - sum(ga) AS BIGINT) AS saldo
FROM sides
GROUP BY pool_id, team
