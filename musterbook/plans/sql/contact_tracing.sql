WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT * FROM {shared_cell_days} WHERE day > DATE '2021-03-31' AND day <= {as_of}
),
reached(ofndr_num, reached_on) USING KEY (ofndr_num) AS (
    SELECT DISTINCT ofndr_num, DATE '2021-03-31'
    FROM dio_ofndr_bed
    WHERE ofndr_num IS NOT NULL AND strt_dt BETWEEN DATE '2021-03-25' AND DATE '2021-03-31'
    UNION ALL
    SELECT person_b, min(day)
    FROM reached carrier
    JOIN contacts ON person_a = carrier.ofndr_num AND day > carrier.reached_on
    LEFT JOIN recurring.reached own ON own.ofndr_num = person_b
    WHERE own.reached_on IS NULL OR day < own.reached_on
    GROUP BY person_b
)
SELECT *, reached_on = DATE '2021-03-31' AS is_source
FROM reached
