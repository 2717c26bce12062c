SELECT ofndr_num, parole_date
FROM {parole_date_revisions}
WHERE is_current
