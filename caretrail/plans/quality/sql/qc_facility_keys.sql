-- uses: patients
SELECT *, greatest(n_patients * (n_descriptions - 1), 0) AS extra_rows
FROM (
    SELECT accessfilepath, hdd, count(*) AS n_patients, bool_or(has_facility) AS listed,
        (SELECT count(*) FROM t_hdd f WHERE f.hdd = p.hdd) AS n_id_matches,
        (
            SELECT count(DISTINCT (f.provincia, f.distrito, f.designacao))
            FROM t_hdd f WHERE f.hdd = p.hdd
        ) AS n_descriptions
    FROM patients p
    GROUP BY accessfilepath, hdd
)
