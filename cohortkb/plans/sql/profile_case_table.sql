-- One row per typed column with the table's row count.
SELECT CAST(p AS INTEGER) AS position, c AS column_name, t AS data_type, n.n_rows
FROM (VALUES (1, 'caseid', 'bigint'),
       (2, 'sex', 'string'),
       (3, 'ageofonset', 'int'),
       (4, 'survivalmonths', 'int'),
       (5, 'diagnosisyear', 'int'),
       (6, 'motorsymptomsscore', 'int'),
       (7, 'gene', 'string'),
       (8, 'variant', 'string'),
       (9, 'onsetsite', 'string'),
       (10, 'familyhistory', 'string'),
       (11, 'progressionrate', 'string'),
       (12, 'target_estagio_real', 'int')) AS s(p, c, t),
     (SELECT count(*) AS n_rows FROM cases_typed) AS n
