-- Every data line's fields beside its file's column names, and what is wrong with it.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
        nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1)
    ] END AS fields
    FROM enrolment_lines
    WHERE line_text <> ''
), headers AS (
    SELECT file_name, [lower(name) FOR name IN fields] AS names FROM split WHERE line_no = 1
)
SELECT *,
    CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN fields IS NULL THEN 'malformed'
        WHEN len(fields) <> len(names) THEN 'field_count'
    END AS problem
FROM split LEFT JOIN headers USING (file_name)
WHERE line_no <> 1
