-- uses: patients, results, membership_rows, group_rows
SELECT DISTINCT
    accessfilepath, nid, gravida,
    nullif(upper(trim(codestadocivil, ' ')), '') AS codestadocivil, nrfilhos,
    nullif(upper(trim(codnivel, ' ')), '') AS codnivel,
    nullif(upper(trim(codprofissao, ' ')), '') AS codprofissao,
    codparametro AS pcr, dataresultado AS pcr_date,
    numgaac, datainscricao, datasaida, motivo, afinidade, site_first_group
FROM patients
LEFT JOIN t_adulto USING (accessfilepath, nid)
LEFT JOIN membership_rows USING (accessfilepath, nid)
LEFT JOIN group_rows USING (accessfilepath, numgaac)
LEFT JOIN (
    SELECT DISTINCT ON (accessfilepath, nid) * FROM results
    WHERE codexame = 'PCR' AND codparametro IS NOT NULL AND dataresultado < DATE '2020-01-01'
    ORDER BY dataresultado DESC, codparametro DESC
) USING (accessfilepath, nid)
LEFT JOIN (
    SELECT accessfilepath, min(datainicio) AS site_first_group FROM group_rows GROUP BY ALL
) USING (accessfilepath)
