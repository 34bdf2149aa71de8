-- Each id's greatest 'title' and 'label' as the old reports cut them from the movie lines. The sort
-- key moves U+E000 to U+FFFF behind all other characters, which gives the order of UTF-16.
WITH commas AS (
    SELECT line,
           [i FOR i IN range(1, length(line) + 1)
            IF line[i] = ',' AND len(string_split(line[i:], '"')) % 2 = 1] AS cuts
    FROM movie_lines
), raw AS (
    SELECT 'title' AS kind, line[:cuts[1] - 1] AS id,
           line[cuts[1] + 1:coalesce(cuts[2] - 1, length(line))] AS text
    FROM commas
    UNION ALL
    SELECT 'label', split_part(line, ',', 1), line[instr(line, ',') + 1:]
    FROM movie_lines WHERE contains(line, ',')
), named AS (
    SELECT kind, TRY_CAST(id AS BIGINT) AS movie_id,
           regexp_replace(regexp_replace(text, '^"', ''), '"$', '') AS name
    FROM raw WHERE regexp_full_match(id, '[+-]?[0-9]+')
)
SELECT *,
       [unicode(c) + CASE WHEN unicode(c) BETWEEN 57344 AND 65535 THEN 2000000 ELSE 0 END
        FOR c IN regexp_extract_all(name, '.')] AS sort_key
FROM named
WHERE name <> '' AND NOT contains(name, chr(9))
QUALIFY row_number() OVER (PARTITION BY kind, movie_id ORDER BY sort_key DESC) = 1
