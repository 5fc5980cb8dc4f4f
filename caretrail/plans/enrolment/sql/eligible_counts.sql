-- uses: three_month_assessments
SELECT IF(eval_date = DATE '2019-03-21', 'old', 'new') AS vintage, provincia, distrito, designacao,
    count(*) AS n_eligible
FROM three_month_assessments
WHERE eligibility = 'Elegible'
GROUP BY ALL
