-- uses: viral_loads, patients
WITH waits AS (
    SELECT provincia,
        (year(dataresultado) + (strftime(dataresultado, '%m-%d') >= '09-21')::INT)::INT
            AS fiscal_year,
        IF(datapedido <= dataresultado, dataresultado - datapedido, NULL)::INT AS waited
    FROM viral_loads
    JOIN patients USING (accessfilepath, nid)
)
SELECT provincia, fiscal_year, count(*) AS n_results, count(waited) AS n_timed,
    list(waited ORDER BY waited)[(count(waited) + 1) // 2] AS median_days,
    list(waited ORDER BY waited)[(9 * count(waited) + 9) // 10] AS p90_days,
    avg((waited <= 28)::INT) AS timely_rate
FROM waits
GROUP BY provincia, fiscal_year
