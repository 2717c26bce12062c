SELECT race_type,
       count(DISTINCT ofndr_num) AS people,
       count(DISTINCT s.ofndr_num) AS segregated,
       count(DISTINCT ofndr_num) FILTER (writeups > 0) AS written_up,
       count(DISTINCT j.ofndr_num) AS employed,
       segregated / people AS segregated_rate,
       written_up / people AS written_up_rate,
       employed / people AS employed_rate
FROM {label_roster}
JOIN {writeup_counts} USING (ofndr_num)
LEFT JOIN {segregation_status} s USING (ofndr_num)
LEFT JOIN {current_jobs} j USING (ofndr_num)
GROUP BY race_type
