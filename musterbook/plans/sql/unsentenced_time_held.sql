SELECT ofndr_num, spell_start AS held_since, {as_of} - spell_start AS days_held,
       CASE
           WHEN days_held >= 365 THEN '365+'
           WHEN days_held >= 90 THEN '90-364'
           WHEN days_held >= 30 THEN '30-89'
           ELSE '0-29'
       END AS band,
       status_missing
FROM (
    SELECT ofndr_num FROM {label_roster} GROUP BY ofndr_num
    HAVING bool_and(lgl_stat_cd = 'Unsentenced')
)
JOIN (
    SELECT ofndr_num, count(lgl_stat_cd) = 0 AS status_missing FROM {roster} GROUP BY ofndr_num
) USING (ofndr_num)
JOIN {custody_spells} USING (ofndr_num)
WHERE spell_start <= {as_of} AND {as_of} < spell_end
