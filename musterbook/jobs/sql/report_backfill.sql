SELECT *
FROM (SELECT last_day({as_of} - to_months(n::INT)) AS as_of FROM range(12) back(n)) months,
     LATERAL {institutional_report: months.as_of}
WHERE body_loc_desc IS NOT NULL
