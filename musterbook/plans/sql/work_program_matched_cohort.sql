WITH cases AS (
    SELECT *, year(spell_end) AS end_year, row_number() OVER in_order = 1 AS is_first,
           coalesce(lead(spell_start) OVER in_order - spell_end <= 365, false) AS returned,
           EXISTS (
               SELECT 1 FROM wrk_prog_assign w
               WHERE w.ofndr_num = s.ofndr_num
                 AND spell_start <= wrk_prog_strt_dt AND wrk_prog_strt_dt < spell_end
           ) AS has_work
    FROM {custody_spells} s
    WINDOW in_order AS (PARTITION BY ofndr_num ORDER BY spell_start)
    QUALIFY spell_end + 365 < {today}
)
SELECT a.ofndr_num, a.spell_start, a.days, a.returned, b.ofndr_num AS control_num,
       b.spell_start AS control_start, b.days AS control_days, b.returned AS control_returned
FROM (SELECT * FROM cases WHERE has_work) a
LEFT JOIN (SELECT * FROM cases WHERE NOT has_work) b
    ON a.end_year = b.end_year AND a.is_first = b.is_first
    AND 5 * b.days >= 4 * a.days AND 5 * b.days <= 6 * a.days
QUALIFY row_number() OVER (
    PARTITION BY a.ofndr_num, a.spell_start ORDER BY abs(a.days - b.days), b.ofndr_num, b.spell_start
) = 1
