-- Frequency-rank codes of the categories over the rows the enrichment keeps.
WITH kept AS (SELECT * FROM cases_typed WHERE ageofonset IS NOT NULL AND survivalmonths IS NOT NULL AND progressionrate IS NOT NULL AND sex IS NOT NULL AND gene IS NOT NULL AND onsetsite IS NOT NULL AND familyhistory IS NOT NULL AND motorsymptomsscore IS NOT NULL),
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
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS code
FROM counts
