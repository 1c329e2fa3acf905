-- Candidate models with their seven weights normalised to sum to one.
WITH raw_weights AS (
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
)
SELECT * FROM model_candidates
