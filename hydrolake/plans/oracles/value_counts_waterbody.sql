-- Raw samples per waterbody type text, NULL its own group.
SELECT waterbody_type, count(*) AS rows FROM water_samples GROUP BY waterbody_type
