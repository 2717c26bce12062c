SELECT source_table, ofndr_num, code, start_dt,
       coalesce(r.end_dt, {today}) AS end_dt, r.end_dt IS NULL AS was_open
FROM {interval_rows} r
WHERE start_dt <= {as_of} AND {as_of} < coalesce(r.end_dt, {today})
