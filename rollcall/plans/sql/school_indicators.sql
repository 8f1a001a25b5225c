-- Reference result of the school_indicators job (DuckDB dialect).
SELECT p.pseudocode, p.ac_year, e.total_enr, e.total_boys, e.total_girls, t.total_tch, t.female_tch,
       CASE WHEN t.total_tch > 0 THEN CAST(e.total_enr AS DOUBLE) / t.total_tch END AS ptr,
       f.infra_score
FROM (SELECT DISTINCT pseudocode, ac_year FROM prof) p
LEFT JOIN enr e ON e.pseudocode = p.pseudocode AND e.ac_year = p.ac_year
LEFT JOIN tch_s t ON t.pseudocode = p.pseudocode AND t.ac_year = p.ac_year
LEFT JOIN fac_sc f ON f.pseudocode = p.pseudocode AND f.ac_year = p.ac_year
