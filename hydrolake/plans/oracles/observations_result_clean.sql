-- Result text trimmed, every '<' and '>' deleted, read as float when a plain decimal; sign of censoring.
WITH c AS (SELECT id, result, replace(replace(trim(result), '<', ''), '>', '') AS s, trim(result) AS t
           FROM water_observations)
SELECT id, result,
  CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS FLOAT) END AS result_clean,
  CASE WHEN starts_with(t, '<') THEN '<' WHEN starts_with(t, '>') THEN '>' END AS censor
FROM c
