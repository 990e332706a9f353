-- Modelled intensity of the buildings in each energy class (DuckDB).
-- uses: building_losses
SELECT energy_class, count(*) AS buildings, sum(area_m2) AS total_area_m2, avg(build_year) AS mean_build_year,
       CAST(sum(loss_kwh) AS DOUBLE) / CAST(sum(area_m2) AS DOUBLE) AS weighted_intensity_kwh_m2,
       median(CAST(loss_kwh AS DOUBLE) / CAST(area_m2 AS DOUBLE)) AS median_intensity_kwh_m2
FROM (SELECT *, CASE WHEN regexp_full_match(upper(trim(energy_label)), '[A-H]') THEN upper(trim(energy_label)) END AS energy_class FROM building_losses)
GROUP BY energy_class
