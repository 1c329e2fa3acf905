-- Display kickoff labels per feed match, shifted by the venue's hour offset.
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
), keyed AS (
    SELECT pool_id, match_no, match_date, kickoff_time,
           strftime(match_date, '%Y-%m-%d') || '|' || team1 || '|' || team2 AS match_key
    FROM feed
), venues AS (
    -- a repeated venue key keeps its first (stadium, city, host_country, offset) row, NULL last
    SELECT * FROM match_venues
    QUALIFY row_number() OVER (PARTITION BY pool_id, match_key
        ORDER BY stadium NULLS LAST, city NULLS LAST, host_country NULLS LAST, offset_hours NULLS LAST) = 1
), joined AS (
    SELECT k.*, v.stadium, v.city, v.host_country, v.offset_hours
    FROM keyed k LEFT JOIN venues v ON v.pool_id = k.pool_id AND v.match_key = k.match_key
), timed AS (
    SELECT *,
           CASE WHEN kickoff_time IS NOT NULL AND trim(kickoff_time) <> '' THEN
               try_strptime(strftime(match_date, '%Y-%m-%d') || ' ' || left(kickoff_time, 5), '%Y-%m-%d %H:%M')
               + to_hours(CAST(coalesce(offset_hours, 0) AS BIGINT))
           END AS kickoff
    FROM joined
)
SELECT pool_id, match_no, match_key,
       coalesce(stadium, 'A definir') AS stadium,
       coalesce(city, 'A definir') AS city,
       coalesce(host_country, 'A definir') AS host_country,
       CAST(coalesce(offset_hours, 0) AS INTEGER) AS offset_hours,
       CASE WHEN kickoff IS NOT NULL THEN strftime(kickoff, '%d/%m/%Y') ELSE strftime(match_date, '%d/%m/%Y') END AS kickoff_date_label,
       strftime(kickoff, '%H:%M') AS kickoff_time_label,
       CASE WHEN kickoff IS NOT NULL THEN strftime(kickoff, '%d/%m/%Y') || ' • ' || strftime(kickoff, '%H:%M')
            ELSE strftime(match_date, '%d/%m/%Y') END AS kickoff_label
FROM timed
