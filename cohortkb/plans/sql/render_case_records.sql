-- Each case written as one sentence group; NULL prints 'unknown'.
SELECT caseid,
       'Case ' || coalesce(CAST(caseid AS VARCHAR), 'unknown') || ': ' || coalesce(CAST(sex AS VARCHAR), 'unknown') || ', onset at ' || coalesce(CAST(ageofonset AS VARCHAR), 'unknown')
       || '. Gene ' || coalesce(CAST(gene AS VARCHAR), 'unknown') || ', variant ' || coalesce(CAST(variant AS VARCHAR), 'unknown') || '. Survival ' || coalesce(CAST(survivalmonths AS VARCHAR), 'unknown')
       || ' months, progression ' || coalesce(CAST(progressionrate AS VARCHAR), 'unknown') || '. Stage ' || coalesce(CAST(target_estagio_real AS VARCHAR), 'unknown') || '.' AS text
FROM cases_typed
