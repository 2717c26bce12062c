WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT person_a, person_b
    FROM {shared_cell_days}
    WHERE day > last_day({as_of} - INTERVAL 12 MONTH) AND day <= {as_of}
),
lowest(ofndr_num, network_id) USING KEY (ofndr_num) AS (
    SELECT DISTINCT person_a, person_a FROM links
    UNION ALL
    SELECT person_b, min(neighbour.network_id)
    FROM lowest neighbour
    JOIN links ON person_a = neighbour.ofndr_num
    JOIN recurring.lowest own ON own.ofndr_num = person_b
    WHERE neighbour.network_id < own.network_id
    GROUP BY person_b
)
SELECT ofndr_num, network_id, count(*) OVER (PARTITION BY network_id) AS network_size,
       (SELECT count(*) FROM links WHERE person_a = ofndr_num) AS cellmates
FROM lowest
