-- Typed cases with every value the enrichment requires.
SELECT * FROM cases_typed
WHERE ageofonset IS NOT NULL AND survivalmonths IS NOT NULL AND progressionrate IS NOT NULL
  AND sex IS NOT NULL AND gene IS NOT NULL
