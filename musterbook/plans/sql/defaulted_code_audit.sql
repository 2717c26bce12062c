WITH held AS {roster},
codes(field, raw_code, default_label, listed, ofndr_num) AS (
    SELECT 'sex', sex, 'Transgender', '[FM]', ofndr_num FROM held
    UNION ALL
    SELECT 'lgl_stat_cd', lgl_stat_cd, 'Unsentenced', '[C1X]', ofndr_num FROM held
    UNION ALL
    SELECT 'race_cd', race_cd, 'Unknown', '[A-LN-SUW]', ofndr_num FROM held
)
SELECT field, raw_code, default_label, count(DISTINCT ofndr_num) AS people
FROM codes
WHERE raw_code IS NULL OR NOT regexp_full_match(raw_code, listed)
GROUP BY ALL
