-- uses: group_rows
SELECT
    accessfilepath, numgaac, hdd, provincia, distrito, designacao, datainicio, datadesintegracao,
    afinidade
FROM group_rows
JOIN t_hdd USING (accessfilepath, hdd)
WHERE datainicio >= DATE '2015-10-01' AND provincia IS NOT NULL
