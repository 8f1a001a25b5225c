-- Reference result of the cohort_transitions job (DuckDB dialect).
SELECT * FROM cohort
