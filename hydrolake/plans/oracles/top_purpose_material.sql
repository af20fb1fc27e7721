-- The ten most frequent (sampling purpose, material) pairs.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, sampling_purpose ASC NULLS LAST, material_type ASC NULLS LAST) AS INTEGER) AS rank,
  sampling_purpose, material_type, rows
FROM (SELECT sampling_purpose, sample_material_type AS material_type, count(*) AS rows
      FROM water_observations GROUP BY ALL)
QUALIFY rank <= 10
