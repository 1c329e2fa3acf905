-- Fields of listed matches that differ between neighbouring valid feed snapshots of a pool.
WITH snapshots AS (
    SELECT DISTINCT payload_id, pool_id, fetched_at, body
    FROM feed_payloads
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.matches') = 'ARRAY'
), pairs AS (
    SELECT pool_id, payload_id, fetched_at, body AS after, lag(body) OVER (PARTITION BY pool_id ORDER BY fetched_at, payload_id) AS before
    FROM snapshots
), items AS (
    SELECT pool_id, payload_id, fetched_at, idx AS match_no,
           json_extract(before, '$.matches[' || (idx - 1) || ']') AS b, json_extract(after, '$.matches[' || (idx - 1) || ']') AS a
    FROM pairs, LATERAL (SELECT unnest(range(1, 1 + CAST(greatest(json_array_length(before, '$.matches'),
                                                                  json_array_length(after, '$.matches')) AS BIGINT))) AS idx) i
    WHERE before IS NOT NULL
), fields AS (
    SELECT pool_id, payload_id, fetched_at, match_no, unnest([
        {'field': 'round', 'old_value': b ->> '$.round', 'new_value': a ->> '$.round'},
        {'field': 'match_date', 'old_value': CAST(CAST(try_strptime(b ->> '$.date', '%Y-%m-%d') AS DATE) AS VARCHAR),
         'new_value': CAST(CAST(try_strptime(a ->> '$.date', '%Y-%m-%d') AS DATE) AS VARCHAR)},
        {'field': 'kickoff_time', 'old_value': b ->> '$.time', 'new_value': a ->> '$.time'},
        {'field': 'team1', 'old_value': b ->> '$.team1', 'new_value': a ->> '$.team1'},
        {'field': 'team2', 'old_value': b ->> '$.team2', 'new_value': a ->> '$.team2'},
        {'field': 'home_goals', 'old_value': b ->> '$.score.ft[0]', 'new_value': a ->> '$.score.ft[0]'},
        {'field': 'away_goals', 'old_value': b ->> '$.score.ft[1]', 'new_value': a ->> '$.score.ft[1]'}]) AS f
    FROM items
)
SELECT pool_id, payload_id, fetched_at, CAST(match_no AS INTEGER) AS match_no, f.field AS field, f.old_value AS old_value, f.new_value AS new_value
FROM fields
WHERE f.old_value IS DISTINCT FROM f.new_value
