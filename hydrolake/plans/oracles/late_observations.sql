-- Per station file named for a period: rows, rows sampled before it and after it.
WITH o AS (
  SELECT source_file, CAST(substr(phenomenon_time, 1, 4) AS INTEGER) AS year,
    CAST(regexp_extract(source_file, '_([0-9]{4})-([0-9]{4})(_chunk[0-9]{3})?\.csv$', 1) AS INTEGER) AS first_year,
    CAST(regexp_extract(source_file, '_([0-9]{4})-([0-9]{4})(_chunk[0-9]{3})?\.csv$', 2) AS INTEGER) AS last_year
  FROM water_observations
  WHERE regexp_matches(source_file, '_([0-9]{4})-([0-9]{4})(_chunk[0-9]{3})?\.csv$')
    AND regexp_full_match(substr(phenomenon_time, 1, 4), '[0-9]{4}'))
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE year < first_year) AS late,
  count(*) FILTER (WHERE year > last_year) AS ahead
FROM o GROUP BY source_file
