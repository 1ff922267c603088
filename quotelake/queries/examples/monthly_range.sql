-- A gold table: each symbol's newest price beside the range of its closes over the last 30 days.
WITH ranges AS (
    SELECT symbol, min(price) AS low_30d, max(price) AS high_30d, count(*) AS closes_30d
    FROM silver_history
    WHERE trade_date BETWEEN date_sub(:as_of, 30) AND :as_of AND price > 0
    GROUP BY symbol
),
newest AS (
    SELECT symbol, max_by(price, struct(quote_date, quote_time, price)) AS current_price
    FROM silver_quotes
    GROUP BY symbol
)
SELECT symbol, current_price, low_30d, high_30d, closes_30d, current_price > high_30d AS is_new_high
FROM ranges JOIN newest USING (symbol);
