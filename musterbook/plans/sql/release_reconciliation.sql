WITH spells AS {custody_spells},
discharges AS (SELECT ofndr_num, spell_end AS day, true AS discharged FROM spells WHERE NOT ongoing),
releases AS (
    SELECT DISTINCT ofndr_num, rlse_dt AS day, true AS released FROM prsn_rlse
    WHERE ofndr_num IS NOT NULL AND rlse_tm IS NOT NULL AND rlse_dt < {today}
),
either AS (SELECT * FROM discharges FULL JOIN releases USING (ofndr_num, day))
SELECT e.ofndr_num, day,
       CASE WHEN discharged AND released THEN 'matched'
            WHEN discharged THEN 'no_release_record'
            WHEN spell_end IS NOT NULL THEN 'still_held'
            ELSE 'not_held' END AS status,
       (spell_end - day)::BIGINT AS days_held_after,
       (SELECT min(h.body_loc_cd) FROM ofndr_loc_hist h
        WHERE h.ofndr_num = e.ofndr_num AND assgn_dt = day) AS next_loc_cd
FROM either e
LEFT JOIN spells s ON s.ofndr_num = e.ofndr_num AND spell_start <= day AND day < spell_end
