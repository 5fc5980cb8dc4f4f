-- uses: patients
SELECT DISTINCT p.accessfilepath, nid, hdd, f.provincia, f.distrito, f.designacao
FROM patients p
LEFT JOIN t_hdd f USING (hdd)
WHERE NOT has_facility
