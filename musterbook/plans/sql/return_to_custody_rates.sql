SELECT year(spell_end) AS discharge_year, horizon::BIGINT AS horizon_days, count(*) AS discharges,
       count(*) FILTER (next_start <= spell_end + horizon) AS returned,
       returned / discharges AS return_rate
FROM (
    SELECT *, lead(spell_start) OVER (PARTITION BY ofndr_num ORDER BY spell_start) AS next_start
    FROM {custody_spells}
)
JOIN unnest([365, 730, 1095]) horizons(horizon) ON spell_end + horizon < {today}
WHERE NOT ongoing
GROUP BY discharge_year, horizon
