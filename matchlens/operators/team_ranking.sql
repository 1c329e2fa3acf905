-- Ranking position and points per roster team.
WITH codes AS (
    SELECT lower(country_name) AS name_key, is_override, min(iso3) AS iso3 FROM country_codes GROUP BY ALL
), dim_country AS (
    SELECT t.pool_id, t.team_name AS country_name, coalesce(o.iso3, c.iso3) AS iso3, true AS is_world_cup_team
    FROM (SELECT DISTINCT pool_id, team_name FROM team_roster WHERE team_name IS NOT NULL) t
    LEFT JOIN codes o ON o.name_key = lower(t.team_name) AND o.is_override
    LEFT JOIN codes c ON c.name_key = lower(t.team_name) AND NOT c.is_override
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
)
SELECT d.pool_id, d.country_name AS team_name, d.iso3, b.fifa_rank, r.fifa_points
FROM dim_country d
LEFT JOIN best b ON b.pool_id = d.pool_id AND b.team_name = d.country_name
LEFT JOIN ranking r ON r.pool_id = b.pool_id AND r.fifa_rank = b.fifa_rank
