WITH RECURSIVE shares AS MATERIALIZED {custody_level_transitions},
classified AS MATERIALIZED (SELECT * FROM {custody_levels} WHERE custody_level IS NOT NULL),
levels AS (
    SELECT custody_level FROM classified
    UNION SELECT from_level FROM shares
    UNION SELECT to_level FROM shares
),
mix(review, custody_level, people) AS (
    SELECT 0, lowest, count(*)::DOUBLE
    FROM (SELECT min(custody_level) AS lowest FROM classified GROUP BY ofndr_num)
    GROUP BY lowest
    UNION ALL
    SELECT review + 1, coalesce(to_level, custody_level), sum(people * coalesce(share, 1))
    FROM mix
    LEFT JOIN shares ON from_level = custody_level
    WHERE review < 12
    GROUP BY ALL
)
SELECT review, custody_level, coalesce(people, 0) AS expected_people
FROM (SELECT unnest(range(13)) AS review, custody_level FROM levels)
LEFT JOIN mix USING (review, custody_level)
