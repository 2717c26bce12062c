WITH states AS (
    SELECT DISTINCT as_of, n, ofndr_num, body_loc_desc AS facility, lgl_stat_cd AS legal_status
    FROM (SELECT n, last_day({as_of} - to_months(n::INT)) AS as_of FROM range(6) back(n)) months,
         LATERAL {label_roster: months.as_of}
)
SELECT ofndr_num, facility, legal_status, min(as_of) AS valid_from,
       if(min(n) > 0, last_day(max(as_of) + 1), NULL) AS valid_to
FROM (
    SELECT *,
           n - row_number() OVER (PARTITION BY ofndr_num, facility, legal_status ORDER BY n) AS run
    FROM states
)
GROUP BY ofndr_num, facility, legal_status, run
