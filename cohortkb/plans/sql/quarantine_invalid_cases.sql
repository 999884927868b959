-- Every raw row, cleaned, with the first missing column the enrichment needs.
WITH cleaned AS (
SELECT caseid,
       NULLIF(sex, '') AS sex,
       CASE WHEN regexp_full_match(trim(NULLIF(ageofonset, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(ageofonset, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(ageofonset, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(ageofonset, '')) AS DOUBLE)) AS INTEGER) END AS ageofonset,
       CASE WHEN regexp_full_match(trim(NULLIF(survivalmonths, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(survivalmonths, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(survivalmonths, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(survivalmonths, '')) AS DOUBLE)) AS INTEGER) END AS survivalmonths,
       CASE WHEN regexp_full_match(trim(NULLIF(diagnosisyear, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(diagnosisyear, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(diagnosisyear, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(diagnosisyear, '')) AS DOUBLE)) AS INTEGER) END AS diagnosisyear,
       CASE WHEN regexp_full_match(trim(NULLIF(motorsymptomsscore, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(motorsymptomsscore, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(motorsymptomsscore, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(motorsymptomsscore, '')) AS DOUBLE)) AS INTEGER) END AS motorsymptomsscore,
       NULLIF(gene, '') AS gene,
       NULLIF(variant, '') AS variant,
       NULLIF(onsetsite, '') AS onsetsite,
       NULLIF(familyhistory, '') AS familyhistory,
       NULLIF(progressionrate, '') AS progressionrate,
       NULLIF(target_estagio_real, '') AS target_estagio_real
FROM cases_raw
)
SELECT caseid, ageofonset, survivalmonths, motorsymptomsscore, progressionrate, sex, gene, onsetsite, familyhistory,
       CASE WHEN ageofonset IS NULL THEN 'missing ageofonset'
            WHEN survivalmonths IS NULL THEN 'missing survivalmonths'
            WHEN progressionrate IS NULL THEN 'missing progressionrate'
            WHEN sex IS NULL THEN 'missing sex'
            WHEN gene IS NULL THEN 'missing gene'
            WHEN onsetsite IS NULL THEN 'missing onsetsite'
            WHEN familyhistory IS NULL THEN 'missing familyhistory'
            WHEN motorsymptomsscore IS NULL THEN 'missing motorsymptomsscore'
       END AS reason
FROM cleaned
