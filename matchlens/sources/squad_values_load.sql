-- Squad size, mean age and market value per team from the landed squad pages.
WITH squad_pages AS (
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
)
SELECT pool_id, team_name, players_count, avg_age, market_value_text, avg_market_value_text, market_value_eur,
       CASE WHEN players_count <> 0 THEN market_value_eur / players_count END AS avg_market_value_eur
FROM squads
