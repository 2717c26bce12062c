SELECT * FROM {institutional_report}
