-- The distinct, typed and repaired rows of all extracts.
-- uses: extract_fields
WITH named AS (
    SELECT vintage,
        fields[list_position(names, 'provincia')] AS province,
        fields[list_position(names, 'distrito')] AS distrito,
        fields[list_position(names, 'hdd')] AS hdd,
        fields[list_position(names, 'designacao')] AS designacao,
        fields[list_position(names, 'nid')] AS nid,
        fields[list_position(names, 'caminho')] AS caminho,
        fields[list_position(names, 'datainiciotarv')] AS started,
        fields[list_position(names, 'maxofdatatarv')] AS maxofdatatarv,
        fields[list_position(names, 'maxofdataproxima')] AS maxofdataproxima,
        fields[list_position(names, 'maxofdataseguimento')] AS maxofdataseguimento,
        fields[list_position(names, 'maxofdataproximaconsulta')] AS maxofdataproximaconsulta
    FROM extract_fields
    WHERE problem IS NULL
)
SELECT DISTINCT vintage,
    CASE
        WHEN province = 'Valmeria' OR (province IS NULL AND distrito = 'Bralanda') THEN 'Valméria'
        WHEN province = 'torvela' THEN 'Torvela'
        ELSE province
    END AS provincia,
    distrito, hdd, designacao, nid, caminho,
    try_strptime(regexp_extract(started, '^(\d{1,2}/\d{1,2}/\d{4})( |$)', 1), '%d/%m/%Y')::DATE
        AS datainiciotarv,
    try_strptime(
        regexp_extract(
            COLUMNS('^maxof'),
            '^(\d{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-1[3-9])( |$)',
            1
        ),
        '%d-%b-%y'
    )::DATE
FROM named
WHERE nid IS NOT NULL
