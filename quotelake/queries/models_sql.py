"""DuckDB reference SQL for the price trend fit, the only model with a closed-form solution."""

from quotelake.queries.common_sql import CLOSES

PRICE_TRENDS = f"""
SELECT symbol, count(*) AS fit_days, exp(regr_slope(y, t)) AS daily_factor, exp(regr_intercept(y, t)) AS trend_price,
    exp(regr_intercept(y, t) + 7 * regr_slope(y, t)) AS forecast_7d,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, t) END AS r_squared
FROM (SELECT symbol, ln(price) AS y, trade_date - DATE '2024-10-31' AS t FROM {CLOSES})
WHERE t BETWEEN -90 AND 0 GROUP BY symbol HAVING count(*) >= 10"""
