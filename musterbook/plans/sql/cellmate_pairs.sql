SELECT person_a, person_b, count(*) AS shared_days, min(day) AS first_day, max(day) AS last_day
FROM {shared_cell_days}
WHERE person_a < person_b
GROUP BY ALL
