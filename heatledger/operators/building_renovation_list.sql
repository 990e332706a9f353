-- Renovation list of every building, with its rank in the municipality (DuckDB).
-- uses: building_losses mean_price
SELECT building_id, municipality_code, municipality, area_m2, loss_kwh, excess_kwh, CAST(loss_kwh AS DOUBLE) / CAST(area_m2 AS DOUBLE) AS intensity_kwh_m2,
       CAST(loss_kwh AS DOUBLE) * mean_price_eur_mwh / 1000 AS cost_eur, CAST(excess_kwh AS DOUBLE) * mean_price_eur_mwh / 1000 AS saving_eur,
       row_number() OVER (PARTITION BY municipality_code ORDER BY excess_kwh DESC, building_id) AS rank
FROM (SELECT *, greatest(loss_kwh - 50 * area_m2, 0) AS excess_kwh FROM building_losses), mean_price
