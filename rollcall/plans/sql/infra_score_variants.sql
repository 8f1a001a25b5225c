-- Reference result of the infra_score_variants job (DuckDB dialect).
SELECT pseudocode,
    CAST((CASE WHEN electricity_availability = 1 THEN 1 ELSE 0 END) + (CASE WHEN library_availability = 1 THEN 1 ELSE 0 END)
       + (CASE WHEN playground_available = 1 THEN 1 ELSE 0 END) + (CASE WHEN internet = 1 THEN 1 ELSE 0 END)
       + (CASE WHEN comp_ict_lab_yn = 1 THEN 1 ELSE 0 END) + (CASE WHEN total_girls_func_toilet > 0 THEN 1 ELSE 0 END)
       + (CASE WHEN total_boys_func_toilet > 0 THEN 1 ELSE 0 END) AS INTEGER) AS infra_score,
    CAST((CASE WHEN electricity_availability = 1 THEN 1 ELSE 0 END) + (CASE WHEN library_availability = 1 THEN 1 ELSE 0 END)
       + (CASE WHEN playground_available = 1 THEN 1 ELSE 0 END) + (CASE WHEN drinking_water_available = 1 THEN 1 ELSE 0 END)
       + (CASE WHEN comp_ict_lab_yn = 1 THEN 1 ELSE 0 END) + (CASE WHEN total_girls_func_toilet > 0 THEN 1 ELSE 0 END)
       + (CASE WHEN total_boys_func_toilet > 0 THEN 1 ELSE 0 END) AS INTEGER) AS infra_score_water_for_internet,
    CAST((CASE WHEN electricity_availability = 1 THEN 1 ELSE 0 END) + (CASE WHEN drinking_water_available = 1 THEN 1 ELSE 0 END)
       + (CASE WHEN playground_available = 1 THEN 1 ELSE 0 END) + (CASE WHEN internet = 1 THEN 1 ELSE 0 END)
       + (CASE WHEN comp_ict_lab_yn = 1 THEN 1 ELSE 0 END) + (CASE WHEN total_girls_func_toilet > 0 THEN 1 ELSE 0 END)
       + (CASE WHEN total_boys_func_toilet > 0 THEN 1 ELSE 0 END) AS INTEGER) AS infra_score_water_for_library
FROM fac WHERE ac_year = '2023-24'
