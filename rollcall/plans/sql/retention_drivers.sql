-- Reference result of the retention_drivers job (DuckDB dialect).
SELECT * FROM drivers
