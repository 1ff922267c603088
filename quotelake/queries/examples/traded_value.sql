-- A silver table: the value traded on each day that has a usable close and a volume.
SELECT symbol, trade_date, close_price * volume AS turnover
FROM bronze_history
WHERE close_price > 0 AND close_price < double('inf') AND volume > 0
