-- uses: enrolment_patients
SELECT vintage, designacao, provincia, distrito, hdd,
    (sum(enrol3mo) OVER facility)::BIGINT AS enrol3mo,
    (sum(enrol6mo) OVER facility)::BIGINT AS enrol6mo
FROM enrolment_patients
WINDOW facility AS (PARTITION BY vintage, designacao)
QUALIFY row_number() OVER (
    facility ORDER BY provincia DESC NULLS LAST, distrito DESC NULLS LAST, hdd DESC NULLS LAST
) = 1
