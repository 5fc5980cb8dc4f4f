-- uses: person_linkage, patients, pickups, consults
WITH members AS (
    SELECT * FROM person_linkage JOIN patients USING (accessfilepath, nid)
), kept_pickups AS (
    SELECT DISTINCT ON (person_nid, person_file, datatarv) person_nid, person_file, datatarv, hdd
    FROM pickups JOIN members USING (accessfilepath, nid)
    WHERE datatarv <= DATE '2019-12-21'
    ORDER BY dataproxima DESC NULLS LAST, accessfilepath DESC, idtarv DESC
), supplied AS (
    SELECT person_nid, person_file, count(*) AS n_pickups, count(*) FILTER (moved) AS n_moves,
        min(datatarv) AS first_pickup, max(datatarv) AS last_pickup,
        last(hdd ORDER BY datatarv) AS last_hdd
    FROM (
        SELECT *,
            hdd <> lag(hdd) OVER (PARTITION BY person_nid, person_file ORDER BY datatarv) AS moved
        FROM kept_pickups
    )
    GROUP BY ALL
), seen AS (
    SELECT person_nid, person_file, count(DISTINCT dataseguimento) AS n_consults,
        max(dataseguimento) AS last_consult
    FROM consults JOIN members USING (accessfilepath, nid)
    WHERE dataseguimento <= DATE '2019-12-21'
    GROUP BY ALL
), persons AS (
    SELECT person_nid, person_file, n_records, min(datainiciotarv) AS first_start,
        first(hdd ORDER BY nid, accessfilepath) AS first_hdd,
        max(datasaidatarv) FILTER (datasaidatarv <= DATE '2019-12-21') AS last_exit,
        last(codestado ORDER BY datasaidatarv, codestado NULLS FIRST)
            FILTER (datasaidatarv <= DATE '2019-12-21') AS last_code
    FROM members
    GROUP BY ALL
)
SELECT person_nid, person_file, n_records, IF(last_pickup IS NULL, first_hdd, last_hdd) AS hdd,
    least(first_start, first_pickup) AS revised_start,
    greatest(last_pickup, last_consult) AS last_visit,
    IF(last_visit > last_exit, NULL, last_exit) AS revised_exit,
    IF(revised_exit IS NULL, NULL, last_code) AS codestado,
    coalesce(n_pickups, 0) AS n_pickups, coalesce(n_consults, 0) AS n_consults,
    coalesce(n_moves, 0) AS n_moves
FROM persons
LEFT JOIN supplied USING (person_nid, person_file)
LEFT JOIN seen USING (person_nid, person_file)
