-- Reference result of the state_transition_rates job (DuckDB dialect).
SELECT * FROM states
