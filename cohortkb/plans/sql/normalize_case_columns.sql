-- Raw cases; their column names are already trimmed and lower-case.
SELECT * FROM cases_raw
