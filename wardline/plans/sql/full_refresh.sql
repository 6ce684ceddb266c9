SELECT * EXCLUDE (scope) FROM scoped_kpi WHERE scope = 'csv'
