SELECT hospital_id, hospital_name, city, bed_count FROM scoped_hospitals WHERE scope = 'raw'
