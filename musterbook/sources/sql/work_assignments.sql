SELECT ofndr_num, wrk_slot_id, wrk_prog_strt_dt, end_dt, scrn_dt, scrn_dcsn_cd, exit_typ_cd,
       updt_usr_id, updt_dt, max_hr_wk, dtl_cmt, adhoc_pay_rate
FROM wrk_prog_assign
