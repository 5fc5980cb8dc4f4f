-- uses: viral_loads, patients
WITH cells AS (
    SELECT year(dataresultado)::INT AS ano, count(*) FILTER (resultado < 1000) AS x
    FROM viral_loads JOIN patients USING (accessfilepath, nid)
    WHERE resultado IS NOT NULL
    GROUP BY ano, accessfilepath, floor(date_diff('year', datanasc, dataresultado) / 5)
), years AS (
    SELECT ano, count(*) AS n_cells, avg(x) AS x_mean, min(x) AS x_min, max(x) AS x_max,
        var_samp(x) AS x_variance, stddev_samp(x) AS x_sd,
        avg(d ** 3) / nullif(avg(d ** 2), 0) ** 1.5 AS x_skewness,
        avg(d ** 4) / nullif(avg(d ** 2), 0) ** 2 AS x_kurtosis,
        list(x ORDER BY x) AS sorted
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY ano) AS d FROM cells)
    GROUP BY ano
), percentiles AS (
    SELECT * EXCLUDE (sorted), [
        IF(n_cells * q % 100 = 0,
            (sorted[n_cells * q // 100] + sorted[n_cells * q // 100 + 1]) / 2,
            sorted[n_cells * q // 100 + 1])
        FOR q IN [1, 5, 10, 25, 50, 75, 90, 95, 99]
    ] AS p
    FROM years
)
SELECT * EXCLUDE (p),
    p[1] AS p1, p[2] AS p5, p[3] AS p10, p[4] AS p25, p[5] AS p50, p[6] AS p75, p[7] AS p90,
    p[8] AS p95, p[9] AS p99
FROM percentiles
