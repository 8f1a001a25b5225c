-- Reference result of the measure_pct_girls_toilet job (DuckDB dialect).
SELECT state, district,
       CASE WHEN coalesce(sum(school_count), 0) = 0 THEN 0.0
            ELSE CAST(sum(schools_with_girls_toilet) AS DOUBLE) / sum(school_count) * 100 END AS pct_girls_toilet
FROM dpi GROUP BY state, district
