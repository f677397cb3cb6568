-- uses: last_vendor_bars, missing_price_ranges
SELECT b.*, fetch_mode
FROM last_vendor_bars b JOIN missing_price_ranges r ON b.symbol = r.symbol AND start_date <= date AND date < end_date
