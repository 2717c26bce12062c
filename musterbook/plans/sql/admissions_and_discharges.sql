SELECT month,
       count(*) FILTER (spell_start <= month - 1 AND month - 1 < spell_end) AS opening,
       count(*) FILTER (spell_start BETWEEN month AND last_day(month)) AS admissions,
       count(*) FILTER (spell_start BETWEEN month AND last_day(month) AND n = 1)
           AS first_admissions,
       count(*) FILTER (spell_end BETWEEN month AND last_day(month)) AS discharges,
       count(*) FILTER (spell_start <= last_day(month) AND last_day(month) < spell_end) AS closing
FROM (SELECT unnest(generate_series(DATE '2012-01-01', {as_of}, INTERVAL 1 MONTH))::DATE AS month)
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY ofndr_num ORDER BY spell_start) AS n
    FROM {custody_spells}
) ON spell_start <= last_day(month) AND spell_end >= month
GROUP BY month
