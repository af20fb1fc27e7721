-- Raw results whose very first character is '<' or '>'.
SELECT count(*) AS rows,
  count(*) FILTER (WHERE starts_with(result, '<') OR starts_with(result, '>')) AS censored,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE starts_with(result, '<') OR starts_with(result, '>')))::DOUBLE / count(*) END AS share
FROM water_observations
