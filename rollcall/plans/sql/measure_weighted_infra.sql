-- Reference result of the measure_weighted_infra job (DuckDB dialect).
SELECT state, district,
       CASE WHEN coalesce(sum(school_count), 0) = 0 THEN 0.0
            ELSE coalesce(sum(avg_infra_score_23 * school_count), 0.0) / sum(school_count) END AS weighted_infra
FROM dpi GROUP BY state, district
