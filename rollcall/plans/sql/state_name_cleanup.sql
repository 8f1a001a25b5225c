-- Reference result of the state_name_cleanup job (DuckDB dialect).
WITH spelt AS (
    SELECT 'profile1' AS table_name, state, count(*) AS row_count FROM profile1 GROUP BY state
    UNION ALL SELECT 'state_anemia', state, count(*) FROM state_anemia GROUP BY state
),
conformed AS (
    SELECT *, trim(regexp_replace(replace(upper(state), '&', ' AND '), '[\p{Z}\x09-\x0D\x{85}]+', ' ', 'g')) AS conformed_state FROM spelt
)
SELECT table_name, state, conformed_state, row_count,
       EXISTS (SELECT 1 FROM conformed o WHERE o.conformed_state = c.conformed_state AND o.table_name <> c.table_name) AS matched
FROM conformed c
