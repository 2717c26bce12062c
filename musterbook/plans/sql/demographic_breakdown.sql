WITH held AS {label_roster}
SELECT coalesce(h.sex, 'All') AS sex,
       coalesce(h.race_type, 'All') AS race_type,
       coalesce(h.age_group, 'All') AS age_group,
       count(DISTINCT ofndr_num) AS people,
       people / (SELECT count(DISTINCT ofndr_num) FROM held) AS share
FROM held h
GROUP BY CUBE (h.sex, h.race_type, h.age_group)
HAVING people > 0
