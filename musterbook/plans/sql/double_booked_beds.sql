SELECT bed_id, min(day) AS run_start, max(day) + 1 AS run_end, max(people) AS peak_people
FROM (
    SELECT bed_id, day, count(*) AS people,
           day - (row_number() OVER (PARTITION BY bed_id ORDER BY day))::INT AS run
    FROM {bed_days}
    WHERE bed_id IS NOT NULL
    GROUP BY bed_id, day
    HAVING count(*) > 1
)
GROUP BY bed_id, run
