-- One typed row per patient, with the place names of their facility.
SELECT
    nid, accessfilepath, hdd, provincia, distrito, designacao, idade, meses, current_age,
    f.hdd IS NOT NULL AS has_facility,
    nullif(upper(trim(sexo, ' ')), '') AS sexo,
    nullif(upper(trim(codproveniencia, ' ')), '') AS codproveniencia,
    nullif(upper(trim(codestado, ' ')), '') AS codestado,
    try_strptime(
        regexp_extract(
            COLUMNS('^data'), '^ *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)( |$)', 1
        ),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE
FROM (SELECT DISTINCT * FROM t_paciente) p
LEFT JOIN t_hdd f USING (accessfilepath, hdd)
