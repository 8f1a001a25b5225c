-- Reference result of the district_infra_rollup job (DuckDB dialect).
SELECT * FROM dinfra
