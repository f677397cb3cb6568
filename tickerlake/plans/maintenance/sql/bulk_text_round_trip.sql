SELECT * FROM raw_company
