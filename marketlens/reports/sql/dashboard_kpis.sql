SELECT * EXCLUDE (period) FROM dashboard_build WHERE period = 'year'
