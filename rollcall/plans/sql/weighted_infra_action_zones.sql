-- Reference result of the weighted_infra_action_zones job (DuckDB dialect).
WITH w AS (
    SELECT state, district,
           coalesce(CAST(sum(CAST(avg_infra_score_23 * school_count AS DECIMAL(26,12))) AS DOUBLE), 0.0) / sum(school_count) AS weighted_infra
    FROM dpi GROUP BY state, district HAVING sum(school_count) > 0
),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY weighted_infra, state, district) AS INTEGER) AS rank,
           state, district, weighted_infra
    FROM w WHERE weighted_infra IS NOT NULL
)
SELECT * FROM r WHERE rank <= (SELECT ceil(count(*) * 0.1) FROM w WHERE weighted_infra IS NOT NULL)
