-- Reference result of the national_transition_rates job (DuckDB dialect).
SELECT * FROM national
