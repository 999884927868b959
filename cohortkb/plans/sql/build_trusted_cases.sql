-- One clean row per case id: the only distinct value of each column, or NULL.
WITH typed AS (
SELECT * REPLACE (
       CASE WHEN regexp_full_match(trim(NULLIF(ageofonset, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(ageofonset, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(ageofonset, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(ageofonset, '')) AS DOUBLE)) AS INTEGER) END AS ageofonset,
       CASE WHEN regexp_full_match(trim(NULLIF(survivalmonths, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(survivalmonths, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(survivalmonths, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(survivalmonths, '')) AS DOUBLE)) AS INTEGER) END AS survivalmonths,
       CASE WHEN regexp_full_match(trim(NULLIF(diagnosisyear, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(diagnosisyear, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(diagnosisyear, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(diagnosisyear, '')) AS DOUBLE)) AS INTEGER) END AS diagnosisyear,
       CASE WHEN regexp_full_match(trim(NULLIF(motorsymptomsscore, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(NULLIF(motorsymptomsscore, '')) AS DOUBLE) > -2147483649.0 AND TRY_CAST(trim(NULLIF(motorsymptomsscore, '')) AS DOUBLE) < 2147483648.0 THEN CAST(trunc(TRY_CAST(trim(NULLIF(motorsymptomsscore, '')) AS DOUBLE)) AS INTEGER) END AS motorsymptomsscore)
FROM cases_raw),
cleaned AS (SELECT caseid,
       CASE lower(nullif(trim(regexp_replace(sex, '^\s+|\s+$', '', 'g')), '')) WHEN 'male' THEN 'Male' WHEN 'm' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'f' THEN 'Female' END AS sex,
       ageofonset,
       survivalmonths,
       diagnosisyear,
       motorsymptomsscore,
       upper(nullif(trim(regexp_replace(gene, '^\s+|\s+$', '', 'g')), '')) AS gene,
       nullif(trim(regexp_replace(variant, '^\s+|\s+$', '', 'g')), '') AS variant,
       CASE lower(nullif(trim(regexp_replace(onsetsite, '^\s+|\s+$', '', 'g')), '')) WHEN 'limb' THEN 'Limb' WHEN 'bulbar' THEN 'Bulbar' WHEN 'respiratory' THEN 'Respiratory' WHEN 'axial' THEN 'Axial' END AS onsetsite,
       CASE lower(nullif(trim(regexp_replace(familyhistory, '^\s+|\s+$', '', 'g')), '')) WHEN 'yes' THEN 'Yes' WHEN 'true' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'false' THEN 'No' END AS familyhistory,
       CASE lower(nullif(trim(regexp_replace(progressionrate, '^\s+|\s+$', '', 'g')), '')) WHEN 'slow' THEN 'Slow' WHEN 'moderate' THEN 'Moderate' WHEN 'fast' THEN 'Fast' WHEN 'rapid' THEN 'Fast' END AS progressionrate,
       CAST(nullif(regexp_extract(nullif(trim(regexp_replace(target_estagio_real, '^\s+|\s+$', '', 'g')), ''), '^(?i:stage )?([1-4])$', 1), '') AS INTEGER) AS target_estagio_real
FROM typed)
SELECT caseid,
       CASE WHEN count(DISTINCT sex) = 1 THEN min(sex) END AS sex,
       CASE WHEN count(DISTINCT ageofonset) = 1 THEN min(ageofonset) END AS ageofonset,
       CASE WHEN count(DISTINCT survivalmonths) = 1 THEN min(survivalmonths) END AS survivalmonths,
       CASE WHEN count(DISTINCT diagnosisyear) = 1 THEN min(diagnosisyear) END AS diagnosisyear,
       CASE WHEN count(DISTINCT motorsymptomsscore) = 1 THEN min(motorsymptomsscore) END AS motorsymptomsscore,
       CASE WHEN count(DISTINCT gene) = 1 THEN min(gene) END AS gene,
       CASE WHEN count(DISTINCT variant) = 1 THEN min(variant) END AS variant,
       CASE WHEN count(DISTINCT onsetsite) = 1 THEN min(onsetsite) END AS onsetsite,
       CASE WHEN count(DISTINCT familyhistory) = 1 THEN min(familyhistory) END AS familyhistory,
       CASE WHEN count(DISTINCT progressionrate) = 1 THEN min(progressionrate) END AS progressionrate,
       CASE WHEN count(DISTINCT target_estagio_real) = 1 THEN min(target_estagio_real) END AS target_estagio_real
FROM cleaned
GROUP BY caseid
