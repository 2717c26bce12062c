SELECT row_number() OVER (ORDER BY furlough_date, ofndr_num) AS position,
       ofndr_num, furlough_date, furlough_date - {as_of} AS days_ahead
FROM {furlough_dates}
WHERE ofndr_num IN (SELECT r.ofndr_num FROM {roster} r)
