-- uses: active_status_monthly
WITH RECURSIVE taken AS (
    SELECT *, coalesce(outcome, 'Unknown') AS care_state
    FROM active_status_monthly WHERE datainiciotarv < eval_date
), moves AS (
    SELECT a.provincia, a.care_state, b.care_state AS next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY a.provincia, a.care_state) AS chance
    FROM taken a JOIN taken b USING (accessfilepath, nid)
    WHERE b.eval_date = a.eval_date + INTERVAL 1 MONTH
    GROUP BY a.provincia, a.care_state, b.care_state
), projection AS (
    SELECT provincia, 0 AS months_ahead, care_state,
        (count(*) FILTER (eval_date = DATE '2019-06-21'))::DOUBLE AS expected_patients
    FROM taken GROUP BY provincia, care_state
    UNION ALL
    SELECT provincia, months_ahead + 1, target, sum(arriving)
    FROM (
        SELECT p.provincia, months_ahead,
            unnest([p.care_state, coalesce(next_state, p.care_state)]) AS target,
            unnest([0, expected_patients * coalesce(chance, 1)]) AS arriving
        FROM projection p
        LEFT JOIN moves m
            ON m.provincia IS NOT DISTINCT FROM p.provincia AND m.care_state = p.care_state
        WHERE months_ahead < 24
    )
    GROUP BY provincia, months_ahead, target
)
SELECT * FROM projection
