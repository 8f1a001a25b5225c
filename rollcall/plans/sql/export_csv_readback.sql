-- Reference result of the export_csv_readback job (DuckDB dialect).
SELECT * FROM dpi
