SELECT *, rank() OVER (PARTITION BY facility ORDER BY writeups DESC) AS rank
FROM (
    SELECT facility, ofndr_num, count(*) AS writeups
    FROM (
        SELECT body_loc_desc AS facility, ofndr_num, min(assgn_dt) AS arrived
        FROM {label_roster}
        GROUP BY ALL
    )
    JOIN dcpln_case USING (ofndr_num)
    WHERE filing_dt BETWEEN arrived AND {as_of}
    GROUP BY ALL
)
QUALIFY rank <= 10
