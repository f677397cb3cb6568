SELECT row_number() OVER (ORDER BY count(*) DESC, industry NULLS LAST) AS value_rank, industry, count(*) AS row_count
FROM raw_company GROUP BY industry
