-- Reference result of the anemia_lookup_coverage job (DuckDB dialect).
SELECT s.state, 'census_only' AS side FROM (SELECT DISTINCT state FROM states) s
WHERE NOT EXISTS (SELECT 1 FROM state_anemia a WHERE upper(a.state) = upper(s.state))
UNION ALL
SELECT a.state, 'lookup_only' FROM (SELECT DISTINCT state FROM state_anemia) a
WHERE NOT EXISTS (SELECT 1 FROM states s WHERE upper(s.state) = upper(a.state))
