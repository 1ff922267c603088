-- A gold table on top of traded_value: how much of each symbol changed hands over the last 30 days.
WITH recent AS (
    SELECT symbol, count(*) AS traded_days, max(trade_date) AS last_trade_date, avg(turnover) AS avg_turnover
    FROM silver_traded_value
    WHERE trade_date >= date_sub(:as_of, 30)
    GROUP BY symbol
)
SELECT symbol, price AS current_price, traded_days, last_trade_date, avg_turnover
FROM recent LEFT JOIN silver_quotes USING (symbol)
