-- Latest non-null value and its year of four indicators per country.
WITH envelopes AS (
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
)
SELECT * FROM latest_indicators
