-- uses: current_earnings
SELECT symbol,
       count(*) FILTER (report_time = 'pre-market') AS pre_market,
       count(*) FILTER (report_time = 'post-market') AS post_market,
       round(sum(if(report_time = 'pre-market', surprise, 0)), 6) AS surprise_pre_market,
       round(sum(if(report_time = 'post-market', surprise, 0)), 6) AS surprise_post_market
FROM current_earnings GROUP BY symbol
