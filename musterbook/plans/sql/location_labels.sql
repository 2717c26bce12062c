WITH trimmed AS (
    SELECT DISTINCT body_loc_desc,
           regexp_replace(body_loc_desc, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name
    FROM body_loc_cd
),
titled AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(name, '[\pL\pN]+(?:[''.]\pL+)*|(?s:.)'),
        lambda word: upper(word[1]) || lower(word[2:])
    ), '') AS title
    FROM trimmed
)
SELECT body_loc_desc,
       CASE
           WHEN name IN ('ANCHORAGE JAIL', 'COOK INLET PRETRIAL') THEN 'Anchorage Jail'
           WHEN name = 'WILDWOOD TRANSITIONAL' THEN 'Wildwood CC'
           WHEN name LIKE 'PALMER%' THEN 'Palmer CC'
           WHEN name = 'ANVIL MTN CC' THEN 'Anvil Mtn'
           WHEN name = 'MATSU PRETRIAL' THEN 'Mat-Su Pretrial'
           WHEN name = 'PT. MACKENZIE CF' THEN 'Pt. Mackenzie'
           WHEN name IN ('WILDWOOD CC', 'FAIRBANKS CC', 'GOOSE CREEK CC', 'HILAND MTN CC',
                         'KETCHIKAN CC', 'LEMON CREEK CC', 'SPRING CREEK CC', 'YUKON-KUSKOKWIM CC')
               THEN replace(title, ' Cc', ' CC')
           ELSE title
       END AS facility
FROM titled
