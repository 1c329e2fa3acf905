-- Squad size, age and market value per roster team.
WITH codes AS (
    SELECT lower(country_name) AS name_key, is_override, min(iso3) AS iso3 FROM country_codes GROUP BY ALL
), dim_country AS (
    SELECT t.pool_id, t.team_name AS country_name, coalesce(o.iso3, c.iso3) AS iso3, true AS is_world_cup_team
    FROM (SELECT DISTINCT pool_id, team_name FROM team_roster WHERE team_name IS NOT NULL) t
    LEFT JOIN codes o ON o.name_key = lower(t.team_name) AND o.is_override
    LEFT JOIN codes c ON c.name_key = lower(t.team_name) AND NOT c.is_override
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
)
SELECT d.pool_id, d.country_name AS team_name, d.iso3, c.players_count, c.avg_age, c.market_value_text,
       c.market_value_eur, CASE WHEN c.players_count <> 0 THEN c.market_value_eur / c.players_count END AS avg_market_value_eur
FROM dim_country d LEFT JOIN conformed c ON c.pool_id = d.pool_id AND c.conformed_name = d.country_name
