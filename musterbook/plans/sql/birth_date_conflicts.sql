SELECT ofndr_num,
       count(DISTINCT d.dob) AS distinct_dobs,
       count(DISTINCT d.dob) FILTER (dob_typ_cd = 'D') AS preferred_dobs,
       min(d.dob) AS earliest_dob,
       max(d.dob) AS latest_dob,
       max(d.dob) - min(d.dob) AS spread_days,
       chosen.dob AS chosen_dob
FROM ofndr_dob d
JOIN ofndr_name USING (name_id)
JOIN {birth_dates} chosen USING (ofndr_num)
GROUP BY ofndr_num, chosen.dob
HAVING count(DISTINCT d.dob) > 1
