-- Reference result of the state_anemia_join job (DuckDB dialect).
SELECT s.state, a.state AS anemia_state, a.child_anemia_rate_pct, s.tr_8_9_girls
FROM states s JOIN state_anemia a ON upper(s.state) = upper(a.state)
