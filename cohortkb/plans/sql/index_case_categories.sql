-- Frequency-rank codes of the categories of the cleaned raw cases.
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
),
kept AS (SELECT * FROM cleaned WHERE ageofonset IS NOT NULL AND survivalmonths IS NOT NULL AND progressionrate IS NOT NULL AND sex IS NOT NULL AND gene IS NOT NULL AND onsetsite IS NOT NULL AND familyhistory IS NOT NULL),
cells AS (
  SELECT 'sex' AS column_name, sex AS value FROM kept
  UNION ALL
  SELECT 'gene' AS column_name, gene AS value FROM kept
  UNION ALL
  SELECT 'onsetsite' AS column_name, onsetsite AS value FROM kept
  UNION ALL
  SELECT 'familyhistory' AS column_name, familyhistory AS value FROM kept
  UNION ALL
  SELECT 'label_progression' AS column_name, progressionrate AS value FROM kept
),
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL),
codes AS (SELECT column_name, value,
          CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS code
          FROM counts)
SELECT k.caseid, sex.code AS sex_index, gene.code AS gene_index, onsetsite.code AS onsetsite_index, familyhistory.code AS familyhistory_index, label_progression.code AS label_progression
FROM kept AS k
LEFT JOIN codes AS sex ON sex.column_name = 'sex' AND sex.value = k.sex
LEFT JOIN codes AS gene ON gene.column_name = 'gene' AND gene.value = k.gene
LEFT JOIN codes AS onsetsite ON onsetsite.column_name = 'onsetsite' AND onsetsite.value = k.onsetsite
LEFT JOIN codes AS familyhistory ON familyhistory.column_name = 'familyhistory' AND familyhistory.value = k.familyhistory
LEFT JOIN codes AS label_progression ON label_progression.column_name = 'label_progression' AND label_progression.value = k.progressionrate
