-- Reference result of the top_states_girls_transition job (DuckDB dialect).
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY tr_8_9_girls DESC NULLS LAST, state) AS INTEGER) AS rank,
           state, tr_8_9_girls
    FROM states
) WHERE rank <= 5
