-- uses: statuses_recent_visit, statuses_30_day, statuses_28_day
SELECT rule, provincia, status, reported AS outcome, count(*) AS n_patients
FROM (
    SELECT 'recent_visit' AS rule, outcome AS reported, * FROM statuses_recent_visit
    UNION ALL BY NAME
    SELECT 'thirty_day_draft' AS rule, draft_outcome AS reported, * FROM statuses_30_day
    UNION ALL BY NAME
    SELECT 'thirty_day' AS rule, outcome AS reported, * FROM statuses_30_day
    UNION ALL BY NAME
    SELECT 'twenty_eight_day_draft' AS rule, draft_outcome AS reported, * FROM statuses_28_day
    UNION ALL BY NAME
    SELECT 'twenty_eight_day' AS rule, outcome AS reported, * FROM statuses_28_day
)
WHERE eval_date = DATE '2019-12-21' AND last_pickup IS NOT NULL
GROUP BY rule, provincia, status, reported
