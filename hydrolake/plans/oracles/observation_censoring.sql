-- Per determinand code: rows, results below a limit, above a range, non-numeric and missing.
WITH c AS (
  SELECT determinand_notation, result, trim(result) AS t,
    CASE WHEN regexp_full_match(replace(replace(trim(result), '<', ''), '>', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(replace(replace(trim(result), '<', ''), '>', '') AS FLOAT) END AS rc
  FROM water_observations)
SELECT determinand_notation, count(*) AS rows,
  count(*) FILTER (WHERE starts_with(t, '<')) AS below,
  count(*) FILTER (WHERE starts_with(t, '>')) AS above,
  count(*) FILTER (WHERE result IS NOT NULL AND rc IS NULL) AS not_numeric,
  count(*) FILTER (WHERE result IS NULL) AS missing
FROM c GROUP BY determinand_notation
