WITH spells AS {custody_spells},
secret_bytes AS (SELECT n, ascii('study-2022'[n + 1]) AS byte FROM range(64) t(n)),
pads AS (
    SELECT unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY n)) AS inner_pad,
           unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY n)) AS outer_pad
    FROM secret_bytes
),
traits AS (
    SELECT ofndr_num, min(sex) AS sex, min(race_cd) AS race_cd, year(min(dob)) // 10 * 10 AS born
    FROM spells LEFT JOIN ofndr USING (ofndr_num) LEFT JOIN {birth_dates} USING (ofndr_num)
    GROUP BY ofndr_num
),
people AS (SELECT *, count(*) OVER (PARTITION BY sex, race_cd, born) < 5 AS masked FROM traits)
SELECT sha256(outer_pad || unhex(sha256(inner_pad || encode(ofndr_num::VARCHAR)))) AS person_key,
       row_number() OVER (PARTITION BY ofndr_num ORDER BY spell_start) AS spell_number,
       year(spell_start) AS admission_year, if(ongoing, NULL, days) AS days,
       if(masked, NULL, sex) AS sex, if(masked, NULL, race_cd) AS race_cd,
       if(masked, NULL, born) AS birth_decade, masked
FROM spells JOIN people USING (ofndr_num), pads
