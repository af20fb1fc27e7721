-- Guideline tests and exceedances per determinand and region of the valid observations.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(replace(replace(trim(result), '<', ''), '>', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(replace(replace(trim(result), '<', ''), '>', '') AS FLOAT) END AS result_clean
  FROM water_observations),
v AS (
  SELECT * FROM c
  WHERE starts_with(id, 'http')
    AND regexp_full_match(trim(sampling_point_latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(sampling_point_longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND NOT (determinand_notation = '0061' AND (result_clean < 0 OR result_clean > 14))
    AND NOT (determinand_notation = '0076' AND (result_clean < -10 OR result_clean > 50))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    sampling_point_notation ASC NULLS LAST, sampling_point_pref_label ASC NULLS LAST,
    sampling_point_longitude ASC NULLS LAST, sampling_point_latitude ASC NULLS LAST,
    sampling_point_region ASC NULLS LAST, sampling_point_area ASC NULLS LAST,
    sampling_point_sub_area ASC NULLS LAST, sampling_point_status ASC NULLS LAST,
    sampling_point_type ASC NULLS LAST, phenomenon_time ASC NULLS LAST, sampling_purpose ASC NULLS LAST,
    sample_material_type ASC NULLS LAST, determinand_notation ASC NULLS LAST,
    determinand_pref_label ASC NULLS LAST, result ASC NULLS LAST, unit ASC NULLS LAST) = 1),
t AS (
  SELECT v.determinand_notation, v.sampling_point_region AS region,
    coalesce(g.upper IS NOT NULL AND v.result_clean::DOUBLE > g.upper, false) AS above,
    coalesce(g.lower IS NOT NULL AND v.result_clean::DOUBLE < g.lower, false) AS below
  FROM v JOIN guideline_limits g ON v.determinand_notation = g.determinand_notation
  WHERE v.result_clean IS NOT NULL)
SELECT determinand_notation, region, count(*) AS tests, count(*) FILTER (WHERE above) AS above,
  count(*) FILTER (WHERE below) AS below,
  (count(*) FILTER (WHERE above) + count(*) FILTER (WHERE below))::DOUBLE / count(*) AS share
FROM t GROUP BY determinand_notation, region
