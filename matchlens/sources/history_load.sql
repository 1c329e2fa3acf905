-- Historical results in the study window, latest delivery per match id.
WITH history AS (
    SELECT match_id, pool_id, date AS match_date, home_team, away_team, home_score, away_score,
           tournament, city, country, neutral, loaded_at
    FROM match_results
    WHERE date BETWEEN DATE '2018-01-01' AND DATE '2026-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY match_id
        ORDER BY loaded_at DESC, home_score DESC NULLS LAST, away_score DESC NULLS LAST,
                 pool_id DESC, date DESC, home_team DESC, away_team DESC, tournament DESC NULLS LAST,
                 city DESC NULLS LAST, country DESC NULLS LAST, neutral DESC NULLS LAST) = 1
)
SELECT * FROM history
