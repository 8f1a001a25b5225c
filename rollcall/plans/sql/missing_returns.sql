-- Reference result of the missing_returns job (DuckDB dialect).
SELECT p.pseudocode, p.ac_year, p.state, p.district, p.block,
       f.pseudocode IS NULL AS no_facility, t.pseudocode IS NULL AS no_teacher, e.pseudocode IS NULL AS no_enrolment, e.total_enr
FROM prof p
LEFT JOIN fac f ON f.pseudocode = p.pseudocode AND f.ac_year = p.ac_year
LEFT JOIN tch t ON t.pseudocode = p.pseudocode AND t.ac_year = p.ac_year
LEFT JOIN enr e ON e.pseudocode = p.pseudocode AND e.ac_year = p.ac_year
WHERE f.pseudocode IS NULL OR t.pseudocode IS NULL OR e.pseudocode IS NULL
