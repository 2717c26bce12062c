SELECT ofndr_num, body_loc_desc AS facility
FROM {label_roster}
QUALIFY row_number() OVER (PARTITION BY ofndr_num ORDER BY assgn_dt DESC, facility NULLS FIRST) = 1
