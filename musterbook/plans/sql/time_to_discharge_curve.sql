WITH spells AS (SELECT year(spell_start) AS admission_year, days, ongoing FROM {custody_spells}),
steps AS (
    SELECT admission_year, step.days, count(*) AS at_risk,
           count(*) FILTER (spells.days = step.days AND NOT ongoing) AS discharged
    FROM (SELECT DISTINCT admission_year, days FROM spells WHERE NOT ongoing) step
    JOIN spells USING (admission_year)
    WHERE spells.days >= step.days
    GROUP BY ALL
)
SELECT *,
       product(1 - discharged / at_risk) OVER (PARTITION BY admission_year ORDER BY days)
           AS still_held
FROM steps
