-- Reference result of the infra_action_zones job (DuckDB dialect).
SELECT * FROM infra_zones
