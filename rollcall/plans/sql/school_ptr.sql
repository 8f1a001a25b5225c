-- Reference result of the school_ptr job (DuckDB dialect).
SELECT e.pseudocode, e.ac_year, e.total_enr, t.total_tch, CAST(e.total_enr AS DOUBLE) / t.total_tch AS ptr
FROM enr e JOIN tch t ON t.pseudocode = e.pseudocode AND t.ac_year = e.ac_year
WHERE t.total_tch > 0
