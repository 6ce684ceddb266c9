SELECT diagnosis_code, diagnosis_desc FROM scoped_diagnoses WHERE scope = 'raw'
