WITH calculations AS (
    SELECT ofndr_num, parole_elig_tracking_id, max(parole_elig_date) AS parole_date
    FROM parole_eligibility_tracking
    JOIN parole_eligibility_dates USING (parole_elig_tracking_id)
    WHERE ofndr_num IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(parole_elig_date_type_cd = 'D' AND coalesce(parole_elig_date_stat_cd, 'O') = 'O')
)
SELECT ofndr_num, parole_elig_tracking_id,
       row_number() OVER by_id AS revision,
       parole_date,
       parole_date - lag(parole_date) OVER by_id AS shift_days,
       lead(parole_elig_tracking_id) OVER by_id IS NULL AS is_current
FROM calculations
WINDOW by_id AS (PARTITION BY ofndr_num ORDER BY parole_elig_tracking_id)
