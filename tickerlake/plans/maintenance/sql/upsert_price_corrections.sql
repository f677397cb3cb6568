-- uses: current_prices, last_vendor_bars
SELECT symbol, date, t.open_price, t.high_price, t.low_price, u.close_price, u.volume, t.load_timestamp,
       if(t.load_timestamp IS NULL, 'inserted', 'updated') AS action
FROM last_vendor_bars u LEFT JOIN current_prices t USING (symbol, date)
UNION ALL
SELECT *, 'kept' FROM current_prices ANTI JOIN last_vendor_bars USING (symbol, date)
