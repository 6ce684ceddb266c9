SELECT hospital_name, diagnosis_category, total_cost
FROM kpi LEFT JOIN diagnosis_categories USING (diagnosis_desc)
ORDER BY total_cost DESC NULLS LAST
