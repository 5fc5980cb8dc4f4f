-- uses: patients
WITH RECURSIVE records AS (
    SELECT *, row_number() OVER (ORDER BY nid, accessfilepath) AS id FROM patients
), links AS (
    SELECT a.id, b.id AS other
    FROM records a JOIN records b USING (datanasc, sexo)
    WHERE a.nid = b.nid OR (a.hdd = b.hdd AND a.datainiciotarv = b.datainiciotarv)
), reachable AS (
    SELECT id, id AS other FROM records
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT r.accessfilepath, r.nid, p.nid AS person_nid, p.accessfilepath AS person_file,
    count(*) OVER person AS n_records, count(DISTINCT r.nid) OVER person AS n_nids
FROM (SELECT id, min(other) AS smallest FROM reachable GROUP BY id) m
JOIN records r ON r.id = m.id
JOIN records p ON p.id = m.smallest
WINDOW person AS (PARTITION BY smallest)
