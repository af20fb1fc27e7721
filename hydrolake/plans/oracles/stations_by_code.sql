-- One station per raw code: the first row by label, double latitude, longitude and region; rows per code.
WITH p AS (
  SELECT sampling_point_notation AS station_id, sampling_point_pref_label AS area_name,
    CASE WHEN regexp_full_match(trim(sampling_point_latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sampling_point_latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(sampling_point_longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sampling_point_longitude) AS DOUBLE) END AS longitude,
    sampling_point_region AS region
  FROM water_observations WHERE sampling_point_notation IS NOT NULL)
SELECT station_id, area_name, latitude, longitude, region, count(*) OVER (PARTITION BY station_id) AS rows
FROM p
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY area_name ASC NULLS LAST, latitude ASC NULLS LAST,
                           longitude ASC NULLS LAST, region ASC NULLS LAST) = 1
