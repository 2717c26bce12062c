SELECT ofndr_num, parole_elig_tracking_id, parole_elig_date_type_cd, parole_elig_date_stat_cd,
       max(parole_elig_date) AS latest_date,
       (parole_elig_date_type_cd = 'D' AND coalesce(parole_elig_date_stat_cd, 'O') = 'O') IS TRUE
           AS qualifies
FROM {parole_date_revisions}
JOIN parole_eligibility_dates USING (parole_elig_tracking_id)
WHERE is_current
GROUP BY ALL
