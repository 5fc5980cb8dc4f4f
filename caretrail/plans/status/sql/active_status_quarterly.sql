-- uses: statuses_28_day
SELECT
    eval_date, accessfilepath, nid, hdd, provincia, distrito, designacao, sexo, datainiciotarv,
    CASE
        WHEN age = 0 THEN '0-11 mths'
        WHEN age > 0 THEN [
            '1-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40+'
        ][least(age // 5, 8) + 1]
    END AS age_band,
    last_pickup, status,
    CASE WHEN eval_date IN ('2018-12-21', '2019-09-21')
        AND draft_outcome IN ('Abandon', 'ART Suspend')
        AND (last_pickup IS NULL OR last_consult IS NULL) THEN 'LTFU' ELSE draft_outcome
    END AS outcome
FROM (
    SELECT *, floor(date_diff('month', datanasc, eval_date) / 12)::INT AS age FROM statuses_28_day
)
WHERE eval_date IN ('2018-12-21', '2019-03-21', '2019-09-21', '2019-12-21')
    AND NOT early AND datainiciotarv >= DATE '2012-01-01'
