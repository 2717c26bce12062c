-- Each discharge stands in as a person of its own, with a copy of the records.
-- The last seven digits of its number are its report date, in days.
WITH ended AS MATERIALIZED (
    SELECT ofndr_num AS person, spell_end - 1 AS last_held,
           row_number() OVER (ORDER BY ofndr_num, spell_end) * 10000000
               + (spell_end - 1 - DATE '0001-01-01') AS id
    FROM {custody_spells}
    WHERE NOT ongoing
),
own_ofndr AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM ofndr t JOIN ended ON person = ofndr_num
),
own_ofndr_name AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM ofndr_name t JOIN ended ON person = ofndr_num
),
own_ofndr_loc_hist AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM ofndr_loc_hist t JOIN ended ON person = ofndr_num
),
own_ofndr_lgl_stat AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM ofndr_lgl_stat t JOIN ended ON person = ofndr_num
),
own_prsn_rlse AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM prsn_rlse t JOIN ended ON person = ofndr_num
),
own_ad_seg AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM ad_seg t JOIN ended ON person = ofndr_num
),
own_dio_ofndr_bed AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM dio_ofndr_bed t JOIN ended ON person = ofndr_num
),
own_parole_eligibility_tracking AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM parole_eligibility_tracking t JOIN ended ON person = ofndr_num
),
own_ofndr_clfn AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM ofndr_clfn t JOIN ended ON person = ofndr_num
),
own_dcpln_case AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM dcpln_case t JOIN ended ON person = ofndr_num
),
own_wrk_prog_assign AS (
    SELECT t.* REPLACE (id AS ofndr_num) FROM wrk_prog_assign t JOIN ended ON person = ofndr_num
),
reports AS (
    WITH ofndr AS (SELECT * FROM own_ofndr),
    ofndr_name AS (SELECT * FROM own_ofndr_name),
    ofndr_loc_hist AS (SELECT * FROM own_ofndr_loc_hist),
    ofndr_lgl_stat AS (SELECT * FROM own_ofndr_lgl_stat),
    prsn_rlse AS (SELECT * FROM own_prsn_rlse),
    ad_seg AS (SELECT * FROM own_ad_seg),
    dio_ofndr_bed AS (SELECT * FROM own_dio_ofndr_bed),
    parole_eligibility_tracking AS (SELECT * FROM own_parole_eligibility_tracking),
    ofndr_clfn AS (SELECT * FROM own_ofndr_clfn),
    dcpln_case AS (SELECT * FROM own_dcpln_case),
    wrk_prog_assign AS (SELECT * FROM own_wrk_prog_assign)
    SELECT *
    FROM {institutional_report_no_fan_out: (DATE '0001-01-01' + (ofndr_num % 10000000)::INT)}
)
SELECT last_held AS as_of, reports.* REPLACE (person AS ofndr_num)
FROM reports
JOIN ended ON id = ofndr_num
