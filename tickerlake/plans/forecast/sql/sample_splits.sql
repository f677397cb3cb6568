-- uses: model_features
WITH numbered AS (
    SELECT symbol, date, close_price AS actual_close, lag(close_price) OVER w AS previous_close,
           row_number() OVER w - 50 AS sample_number, count(*) OVER (PARTITION BY symbol) - 50 AS n
    FROM model_features
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, CASE WHEN sample_number > floor(0.8 * n) THEN 'test'
               WHEN sample_number > floor(0.9 * floor(0.8 * n)) THEN 'validation'
               WHEN sample_number > 0 THEN 'train' ELSE 'input' END AS split
FROM numbered WHERE n > 0
