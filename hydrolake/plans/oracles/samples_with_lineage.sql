-- Raw samples with source file, a fixed processing time and run id.
SELECT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l,
  dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l,
  ccme_values, ccme_wqi, source_file, TIMESTAMP '2026-01-01 00:00:00' AS processed_at,
  'run-000001' AS pipeline_run_id
FROM water_samples
