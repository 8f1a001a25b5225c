-- Reference result of the district_policy_indicators job (DuckDB dialect).
SELECT * FROM dpi
