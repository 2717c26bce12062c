SELECT as_of, body_loc_desc AS facility, lgl_stat_cd AS legal_status,
       count(DISTINCT ofndr_num) AS people
FROM (
    SELECT last_day(unnest(generate_series(DATE '2012-01-01', {as_of}, INTERVAL 1 MONTH))) AS as_of
) months, LATERAL {label_roster: months.as_of}
GROUP BY ALL
