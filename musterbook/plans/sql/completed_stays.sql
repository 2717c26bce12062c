SELECT DISTINCT *, end_dt - assgn_dt AS days
FROM {stays}
WHERE end_dt BETWEEN assgn_dt AND {today}
