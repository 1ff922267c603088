-- A silver table: the value traded per symbol and day, under a renamed key.
SELECT symbol AS ticker, trade_date AS day, close_price * volume AS amount
FROM bronze_history
WHERE close_price > 0 AND volume > 0
