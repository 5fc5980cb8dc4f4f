-- uses: support_group_list
WITH lives AS (
    SELECT provincia, accessfilepath, numgaac, began,
        min(datadesintegracao) FILTER (datadesintegracao >= began) AS closed
    FROM (
        SELECT *, min(datainicio) OVER (PARTITION BY provincia, accessfilepath, numgaac) AS began
        FROM support_group_list
    )
    GROUP BY ALL
), months AS (
    SELECT provincia, month_start,
        count(*) FILTER (date_trunc('month', began) = month_start) AS founded,
        count(*) FILTER (date_trunc('month', closed) = month_start) AS ended
    FROM (
        SELECT *,
            unnest(generate_series(DATE '2015-10-01', DATE '2019-12-01', INTERVAL 1 MONTH))::DATE
                AS month_start
        FROM lives
    )
    GROUP BY ALL
)
SELECT *,
    (sum(founded - ended) OVER (PARTITION BY provincia ORDER BY month_start))::BIGINT AS n_running
FROM months
