-- Reference result of the transition_action_zones job (DuckDB dialect).
SELECT * FROM transition_zones
