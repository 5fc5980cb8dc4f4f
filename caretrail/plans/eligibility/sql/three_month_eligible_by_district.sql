-- uses: three_month_eligibility, statuses_28_day
SELECT e.provincia, e.distrito, count(*) AS n_eligible
FROM three_month_eligibility e
JOIN statuses_28_day USING (accessfilepath, nid)
WHERE eligibility = 'Elegible' AND eval_date = DATE '2019-09-21' AND NOT early AND status = 'Active'
GROUP BY ALL
