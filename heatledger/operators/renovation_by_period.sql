-- Stock, loss and saving per municipality and construction period (DuckDB).
-- uses: building_losses mean_price
SELECT municipality_code, municipality, period, count(*) AS buildings, sum(area_m2) AS total_area_m2, sum(loss_kwh) AS loss_kwh,
       sum(greatest(loss_kwh - 50 * area_m2, 0)) AS excess_kwh,
       CAST(sum(greatest(loss_kwh - 50 * area_m2, 0)) AS DOUBLE) * any_value(mean_price_eur_mwh) / 1000 AS saving_eur,
       CAST(sum(loss_kwh) AS DOUBLE) / nullif(CAST(sum(sum(loss_kwh)) OVER (PARTITION BY municipality_code, municipality) AS DOUBLE), 0) AS loss_share
FROM building_losses LEFT JOIN (SELECT year_min, year_max, period FROM uvalue_bands) ON build_year BETWEEN year_min AND year_max, mean_price
GROUP BY municipality_code, municipality, period
