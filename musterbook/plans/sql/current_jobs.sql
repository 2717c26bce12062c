SELECT *
FROM (
    SELECT ofndr_num, wrk_slot_id, wrk_prog_strt_dt, scrn_dt, scrn_dcsn_cd, exit_typ_cd, end_dt,
           pay_rate, wrk_loc_desc, job_title_desc, updt_usr_id, updt_dt, max_hr_wk, dtl_cmt,
           adhoc_pay_rate
    FROM wrk_prog_assign
    JOIN wrk_assign_slot USING (wrk_slot_id)
    JOIN pos_loc_cd workplace USING (pos_loc_cd)
    JOIN job_title USING (job_title_cd)
    WHERE ofndr_num IS NOT NULL
      AND wrk_prog_strt_dt <= {as_of} AND {as_of} < coalesce(end_dt, {today})
)
QUALIFY row_number() OVER (
    PARTITION BY ofndr_num
    ORDER BY wrk_prog_strt_dt DESC, wrk_slot_id, scrn_dt NULLS FIRST, scrn_dcsn_cd NULLS FIRST,
             exit_typ_cd NULLS FIRST, end_dt NULLS FIRST, pay_rate NULLS FIRST,
             wrk_loc_desc NULLS FIRST, job_title_desc NULLS FIRST, updt_usr_id NULLS FIRST,
             updt_dt NULLS FIRST, max_hr_wk NULLS FIRST, dtl_cmt NULLS FIRST,
             adhoc_pay_rate NULLS FIRST
) = 1
