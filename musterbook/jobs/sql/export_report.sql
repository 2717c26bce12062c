SELECT *, strftime({as_of}, '%B-%Y') AS folder
FROM {institutional_report}
WHERE body_loc_desc IS NOT NULL
