-- Buildings by saved heat per euro, with running sums and a budget of a tenth of the total (DuckDB).
-- uses: building_losses mean_price
SELECT building_id, municipality_code, municipality, position, investment_eur, running_investment_eur, running_excess_kwh,
       CAST(running_excess_kwh AS DOUBLE) * mean_price_eur_mwh / 1000 AS running_saving_eur,
       running_investment_eur * 10 <= sum(investment_eur) OVER () AS funded
FROM (
  SELECT *, row_number() OVER o AS position, sum(investment_eur) OVER o AS running_investment_eur, sum(excess_kwh) OVER o AS running_excess_kwh
  FROM (SELECT *, loss_kwh - 50 * area_m2 AS excess_kwh, 250 * area_m2 AS investment_eur,
               round(CAST(loss_kwh AS DOUBLE) / CAST(area_m2 AS DOUBLE), 9) AS intensity FROM building_losses)
  WHERE excess_kwh > 0
  WINDOW o AS (ORDER BY intensity DESC, building_id ROWS UNBOUNDED PRECEDING)
), mean_price
