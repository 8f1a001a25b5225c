-- Reference result of the school_ptr_change job (DuckDB dialect).
WITH sp AS (
    SELECT e.pseudocode, e.ac_year, CAST(e.total_enr AS DOUBLE) / t.total_tch AS ptr
    FROM enr e JOIN tch t ON t.pseudocode = e.pseudocode AND t.ac_year = e.ac_year
    WHERE t.total_tch > 0
)
SELECT b.pseudocode, b.ptr AS ptr_23, n.ptr AS ptr_24, n.ptr - b.ptr AS ptr_change
FROM sp b JOIN sp n ON n.pseudocode = b.pseudocode
WHERE b.ac_year = '2023-24' AND n.ac_year = '2024-25'
