-- Reference result of the bottom_infra_districts job (DuckDB dialect).
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY avg_infra_score_23 ASC NULLS LAST, state, district) AS INTEGER) AS rank,
           state, district, school_count, total_enr_23, avg_infra_score_23
    FROM dinfra
) WHERE rank <= 5
