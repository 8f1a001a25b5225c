-- Reference result of the measure_pct_electricity job (DuckDB dialect).
SELECT state, rural_urban_label,
       CASE WHEN coalesce(sum(school_count), 0) = 0 THEN 0.0
            ELSE CAST(sum(schools_with_electricity) AS DOUBLE) / sum(school_count) * 100 END AS pct_electricity
FROM dpi GROUP BY state, rural_urban_label
