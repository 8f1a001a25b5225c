-- Reference result of the state_anemia_export job (DuckDB dialect).
SELECT state, child_anemia_rate_pct FROM state_anemia
