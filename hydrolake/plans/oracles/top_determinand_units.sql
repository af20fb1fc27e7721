-- The ten most frequent (determinand label, unit) pairs.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, determinand_label ASC NULLS LAST, unit ASC NULLS LAST) AS INTEGER) AS rank,
  determinand_label, unit, rows
FROM (SELECT determinand_pref_label AS determinand_label, unit, count(*) AS rows
      FROM water_observations GROUP BY ALL)
QUALIFY rank <= 10
