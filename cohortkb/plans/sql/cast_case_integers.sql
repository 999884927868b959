-- The four number columns of the raw cases as 32-bit integers.
SELECT caseid,
       CASE WHEN regexp_full_match(trim(NULLIF(ageofonset, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(ageofonset, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(ageofonset, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(ageofonset, '')) AS DOUBLE)) AS INTEGER) END AS ageofonset,
       CASE WHEN regexp_full_match(trim(NULLIF(survivalmonths, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(survivalmonths, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(survivalmonths, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(survivalmonths, '')) AS DOUBLE)) AS INTEGER) END AS survivalmonths,
       CASE WHEN regexp_full_match(trim(NULLIF(diagnosisyear, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(diagnosisyear, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(diagnosisyear, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(diagnosisyear, '')) AS DOUBLE)) AS INTEGER) END AS diagnosisyear,
       CASE WHEN regexp_full_match(trim(NULLIF(motorsymptomsscore, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(motorsymptomsscore, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(motorsymptomsscore, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(motorsymptomsscore, '')) AS DOUBLE)) AS INTEGER) END AS motorsymptomsscore
FROM cases_raw
