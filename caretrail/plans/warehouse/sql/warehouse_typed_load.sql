-- uses: patients, pickup_rows, consult_rows
WITH distinct_rows AS (
    SELECT 't_hdd' AS table_name, *, count(*) AS copies FROM t_hdd GROUP BY ALL
    UNION ALL BY NAME
    SELECT 't_paciente' AS table_name, *, count(*) AS copies FROM t_paciente GROUP BY ALL
    UNION ALL BY NAME
    SELECT 't_tarv' AS table_name, *, datatarv IS NULL AS undated FROM pickup_rows
    UNION ALL BY NAME
    SELECT 't_seguimento' AS table_name, *, dataseguimento IS NULL AS undated FROM consult_rows
    UNION ALL BY NAME
    SELECT 't_resultadoslaboratorio' AS table_name, *, count(*) AS copies
    FROM t_resultadoslaboratorio GROUP BY ALL
    UNION ALL BY NAME
    SELECT 't_observacaopaciente' AS table_name, *, count(*) AS copies
    FROM t_observacaopaciente GROUP BY ALL
    UNION ALL BY NAME
    SELECT 't_adulto' AS table_name, *, count(*) AS copies FROM t_adulto GROUP BY ALL
    UNION ALL BY NAME
    SELECT 't_gaac' AS table_name, *, count(*) AS copies FROM t_gaac GROUP BY ALL
    UNION ALL BY NAME
    SELECT 't_gaac_actividades' AS table_name, *, count(*) AS copies
    FROM t_gaac_actividades GROUP BY ALL
    UNION ALL BY NAME
    SELECT 't_buscaactiva' AS table_name, *, count(*) AS copies FROM t_buscaactiva GROUP BY ALL
    UNION ALL BY NAME
    SELECT 't_tratamentoseguimento' AS table_name, *, count(*) AS copies
    FROM t_tratamentoseguimento GROUP BY ALL
), fates AS (
    SELECT table_name, copies,
        CASE
            WHEN table_name IN ('t_hdd', 't_gaac') THEN 'loaded'
            WHEN r.nid IS NULL THEN 'no_nid'
            WHEN p.nid IS NULL THEN 'no_patient'
            WHEN undated THEN 'no_date'
            ELSE 'loaded'
        END AS fate
    FROM distinct_rows r
    LEFT JOIN patients p ON p.nid = r.nid AND p.accessfilepath = r.accessfilepath
)
SELECT table_name,
    coalesce(sum(copies), 0)::BIGINT AS rows_in,
    coalesce(sum(copies - 1), 0)::BIGINT AS surplus_copies,
    count(*) FILTER (fate = 'no_nid') AS no_nid,
    count(*) FILTER (fate = 'no_patient') AS no_patient,
    count(*) FILTER (fate = 'no_date') AS no_date,
    count(*) FILTER (fate = 'loaded') AS rows_loaded
FROM unnest([
    't_hdd', 't_paciente', 't_tarv', 't_seguimento', 't_resultadoslaboratorio',
    't_observacaopaciente', 't_adulto', 't_gaac', 't_gaac_actividades', 't_buscaactiva',
    't_tratamentoseguimento'
]) names (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY ALL
