-- Case statistics per gene value (NULL its own group).
SELECT gene, count(*) AS n_cases, min(ageofonset) AS age_min, max(ageofonset) AS age_max,
       avg(ageofonset) AS age_mean, CAST(median(ageofonset) AS DOUBLE) AS age_median, avg(survivalmonths) AS survival_mean
FROM cases_typed
GROUP BY gene
