-- Ids held by several distinct raw rows, and the columns that differ among them.
WITH d AS (SELECT DISTINCT * FROM cases_raw)
SELECT caseid, CAST(count(*) AS INTEGER) AS n_rows,
       list_filter([CASE WHEN count(DISTINCT ageofonset) > 1 OR (count(ageofonset) > 0 AND count(ageofonset) < count(*)) THEN 'ageofonset' END,
                CASE WHEN count(DISTINCT diagnosisyear) > 1 OR (count(diagnosisyear) > 0 AND count(diagnosisyear) < count(*)) THEN 'diagnosisyear' END,
                CASE WHEN count(DISTINCT familyhistory) > 1 OR (count(familyhistory) > 0 AND count(familyhistory) < count(*)) THEN 'familyhistory' END,
                CASE WHEN count(DISTINCT gene) > 1 OR (count(gene) > 0 AND count(gene) < count(*)) THEN 'gene' END,
                CASE WHEN count(DISTINCT motorsymptomsscore) > 1 OR (count(motorsymptomsscore) > 0 AND count(motorsymptomsscore) < count(*)) THEN 'motorsymptomsscore' END,
                CASE WHEN count(DISTINCT onsetsite) > 1 OR (count(onsetsite) > 0 AND count(onsetsite) < count(*)) THEN 'onsetsite' END,
                CASE WHEN count(DISTINCT progressionrate) > 1 OR (count(progressionrate) > 0 AND count(progressionrate) < count(*)) THEN 'progressionrate' END,
                CASE WHEN count(DISTINCT sex) > 1 OR (count(sex) > 0 AND count(sex) < count(*)) THEN 'sex' END,
                CASE WHEN count(DISTINCT survivalmonths) > 1 OR (count(survivalmonths) > 0 AND count(survivalmonths) < count(*)) THEN 'survivalmonths' END,
                CASE WHEN count(DISTINCT target_estagio_real) > 1 OR (count(target_estagio_real) > 0 AND count(target_estagio_real) < count(*)) THEN 'target_estagio_real' END,
                CASE WHEN count(DISTINCT variant) > 1 OR (count(variant) > 0 AND count(variant) < count(*)) THEN 'variant' END], lambda x: x IS NOT NULL) AS columns
FROM d
GROUP BY caseid
HAVING count(*) > 1
