-- Reference result of the school_enrolment_stream job (DuckDB dialect).
SELECT pseudocode, ac_year, total_enr, total_boys, total_girls FROM enr
