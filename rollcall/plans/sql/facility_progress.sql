-- Reference result of the facility_progress job (DuckDB dialect).
WITH had AS (
    UNPIVOT (
        SELECT pseudocode, ac_year,
            CAST(CASE WHEN electricity_availability IS NOT NULL THEN electricity_availability = 1 END AS INTEGER) AS electricity,
            CAST(CASE WHEN library_availability IS NOT NULL THEN library_availability = 1 END AS INTEGER) AS library,
            CAST(CASE WHEN playground_available IS NOT NULL THEN playground_available = 1 END AS INTEGER) AS playground,
            CAST(CASE WHEN internet IS NOT NULL THEN internet = 1 END AS INTEGER) AS internet,
            CAST(CASE WHEN comp_ict_lab_yn IS NOT NULL THEN comp_ict_lab_yn = 1 END AS INTEGER) AS comp_lab,
            CAST(CASE WHEN total_girls_func_toilet IS NOT NULL THEN total_girls_func_toilet > 0 END AS INTEGER) AS girls_toilet,
            CAST(CASE WHEN total_boys_func_toilet IS NOT NULL THEN total_boys_func_toilet > 0 END AS INTEGER) AS boys_toilet
        FROM fac
    ) ON electricity, library, playground, internet, comp_lab, girls_toilet, boys_toilet INTO NAME facility VALUE has_it
)
SELECT p.state, p.district, b.facility, CAST(count(*) AS BIGINT) AS schools,
       CAST(sum(b.has_it) AS BIGINT) AS had_23, CAST(sum(n.has_it) AS BIGINT) AS had_24,
       CAST(count(*) FILTER (n.has_it > b.has_it) AS BIGINT) AS gained, CAST(count(*) FILTER (n.has_it < b.has_it) AS BIGINT) AS lost
FROM had b
JOIN had n ON n.pseudocode = b.pseudocode AND n.facility = b.facility AND b.ac_year = '2023-24' AND n.ac_year = '2024-25'
JOIN prof p ON p.pseudocode = b.pseudocode AND p.ac_year = '2023-24'
GROUP BY p.state, p.district, b.facility
