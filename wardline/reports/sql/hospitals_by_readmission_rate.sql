SELECT hospital_name, readmission_rate FROM kpi ORDER BY readmission_rate DESC
