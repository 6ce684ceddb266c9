SELECT
    hospital_id, hospital_name, diagnosis_desc, diagnosis_category,
    total_visits, total_readmissions, readmission_rate, total_cost, avg_cost
FROM kpi JOIN diagnosis_categories USING (diagnosis_desc)
WHERE diagnosis_category = 'Cardiology'
ORDER BY readmission_rate DESC
