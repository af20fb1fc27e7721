-- Each distinct sample date text parsed strictly as dd-MM-yyyy.
WITH d AS (
  SELECT sample_date,
    CASE WHEN regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(sample_date, '%d-%m-%Y')::DATE END AS date_value
  FROM (SELECT DISTINCT sample_date FROM water_samples))
SELECT sample_date, date_value, CAST(year(date_value) AS INTEGER) AS year, strftime(date_value, '%Y-%m') AS year_month FROM d
