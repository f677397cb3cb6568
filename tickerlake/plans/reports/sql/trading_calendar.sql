-- uses: price_history
SELECT strftime(date, '%Y%m%d')::INTEGER AS date_key, date AS full_date, day(date)::INTEGER AS day_of_month,
       month(date)::INTEGER AS month_number, quarter(date)::INTEGER AS quarter_number,
       year(date)::INTEGER AS year_number, isodow(date)::INTEGER AS day_of_week, week(date)::INTEGER AS week_of_year,
       dayname(date) AS day_name, monthname(date) AS month_name, day_name LIKE 'S%' AS is_weekend,
       day(date + 1) = 1 AS is_month_end, count(*) AS symbol_count, sum(volume)::DECIMAL(30, 0) AS total_volume
FROM price_history GROUP BY date
