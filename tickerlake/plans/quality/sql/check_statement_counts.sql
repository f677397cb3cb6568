SELECT symbol, coalesce(a.n, 0) AS count_a, coalesce(b.n, 0) AS count_b, abs(count_a - count_b) AS diff_count,
       CASE WHEN count_a > count_b THEN diff_count ELSE (count_a = count_b)::BIGINT END AS fewer_rows_delta,
       CASE WHEN a.n = b.n THEN 0 WHEN a.n <> b.n THEN 2 ELSE 1 END::BIGINT AS unmatched_pairs
FROM (SELECT symbol, count(*) AS n FROM raw_income_statement GROUP BY symbol) a
FULL JOIN (SELECT symbol, count(*) AS n FROM raw_balance_sheet GROUP BY symbol) b USING (symbol)
