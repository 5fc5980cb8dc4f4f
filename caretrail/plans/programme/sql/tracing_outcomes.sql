-- uses: tracing_rows, patients, pickups
WITH absences AS (
    SELECT provincia, t.accessfilepath, t.nid, datacomecoufaltar AS missed,
        min(datatarv) - datacomecoufaltar AS days_away
    FROM tracing_rows t
    JOIN patients USING (accessfilepath, nid)
    LEFT JOIN pickups p ON p.accessfilepath = t.accessfilepath AND p.nid = t.nid
        AND datatarv > datacomecoufaltar AND datatarv <= DATE '2019-12-21'
    WHERE datacomecoufaltar + 90 <= DATE '2019-12-21'
    GROUP BY provincia, t.accessfilepath, t.nid, datacomecoufaltar
)
SELECT provincia, (year(missed) + (strftime(missed, '%m-%d') >= '09-21')::INT)::INT AS fiscal_year,
    count(*) AS n_absences,
    count(*) FILTER (days_away <= 90) AS back_soon,
    count(*) FILTER (days_away > 90) AS back_later,
    count(*) FILTER (days_away IS NULL) AS not_back,
    back_soon / n_absences AS return_rate
FROM absences
GROUP BY provincia, fiscal_year
