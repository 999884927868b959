-- Missing, unreadable and distinct values per raw column.
SELECT 'sex' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE sex IS NULL OR sex = '') AS n_null,
       CAST(0 AS BIGINT) AS n_unreadable,
       count(DISTINCT sex) FILTER (WHERE sex <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'ageofonset' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE ageofonset IS NULL OR ageofonset = '') AS n_null,
       CAST(count(*) FILTER (WHERE ageofonset IS NOT NULL AND ageofonset <> '' AND (CASE WHEN regexp_full_match(trim(ageofonset), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(ageofonset) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(ageofonset) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(ageofonset) AS DOUBLE)) AS INTEGER) END) IS NULL) AS BIGINT) AS n_unreadable,
       count(DISTINCT ageofonset) FILTER (WHERE ageofonset <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'survivalmonths' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE survivalmonths IS NULL OR survivalmonths = '') AS n_null,
       CAST(count(*) FILTER (WHERE survivalmonths IS NOT NULL AND survivalmonths <> '' AND (CASE WHEN regexp_full_match(trim(survivalmonths), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(survivalmonths) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(survivalmonths) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(survivalmonths) AS DOUBLE)) AS INTEGER) END) IS NULL) AS BIGINT) AS n_unreadable,
       count(DISTINCT survivalmonths) FILTER (WHERE survivalmonths <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'diagnosisyear' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE diagnosisyear IS NULL OR diagnosisyear = '') AS n_null,
       CAST(count(*) FILTER (WHERE diagnosisyear IS NOT NULL AND diagnosisyear <> '' AND (CASE WHEN regexp_full_match(trim(diagnosisyear), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(diagnosisyear) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(diagnosisyear) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(diagnosisyear) AS DOUBLE)) AS INTEGER) END) IS NULL) AS BIGINT) AS n_unreadable,
       count(DISTINCT diagnosisyear) FILTER (WHERE diagnosisyear <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'motorsymptomsscore' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE motorsymptomsscore IS NULL OR motorsymptomsscore = '') AS n_null,
       CAST(count(*) FILTER (WHERE motorsymptomsscore IS NOT NULL AND motorsymptomsscore <> '' AND (CASE WHEN regexp_full_match(trim(motorsymptomsscore), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(motorsymptomsscore) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(motorsymptomsscore) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(motorsymptomsscore) AS DOUBLE)) AS INTEGER) END) IS NULL) AS BIGINT) AS n_unreadable,
       count(DISTINCT motorsymptomsscore) FILTER (WHERE motorsymptomsscore <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'gene' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE gene IS NULL OR gene = '') AS n_null,
       CAST(0 AS BIGINT) AS n_unreadable,
       count(DISTINCT gene) FILTER (WHERE gene <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'variant' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE variant IS NULL OR variant = '') AS n_null,
       CAST(0 AS BIGINT) AS n_unreadable,
       count(DISTINCT variant) FILTER (WHERE variant <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'onsetsite' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE onsetsite IS NULL OR onsetsite = '') AS n_null,
       CAST(0 AS BIGINT) AS n_unreadable,
       count(DISTINCT onsetsite) FILTER (WHERE onsetsite <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'familyhistory' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE familyhistory IS NULL OR familyhistory = '') AS n_null,
       CAST(0 AS BIGINT) AS n_unreadable,
       count(DISTINCT familyhistory) FILTER (WHERE familyhistory <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'progressionrate' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE progressionrate IS NULL OR progressionrate = '') AS n_null,
       CAST(0 AS BIGINT) AS n_unreadable,
       count(DISTINCT progressionrate) FILTER (WHERE progressionrate <> '') AS n_distinct
FROM cases_raw
UNION ALL
SELECT 'target_estagio_real' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE target_estagio_real IS NULL OR target_estagio_real = '') AS n_null,
       CAST(0 AS BIGINT) AS n_unreadable,
       count(DISTINCT target_estagio_real) FILTER (WHERE target_estagio_real <> '') AS n_distinct
FROM cases_raw
