-- uses: enrolment_facility_totals
SELECT designacao, distrito,
    first(provincia ORDER BY vintage = 'new') AS provincia,
    first(hdd ORDER BY vintage = 'new') AS hdd,
    max(enrol3mo) AS enrol3mo,
    max(enrol6mo) AS enrol6mo,
    IF(count(*) = 2, 'both', min(vintage)) AS found_in
FROM enrolment_facility_totals
WHERE vintage IN ('old', 'new')
GROUP BY designacao, distrito
