-- A silver table: the quotes that have a usable price, under a renamed key.
SELECT symbol AS ticker, CAST(quoted_at AS date) AS day, price AS amount
FROM bronze_quotes
WHERE price > 0
