-- uses: three_month_assessments
SELECT * EXCLUDE (eval_date) FROM three_month_assessments WHERE eval_date = DATE '2019-09-21'
