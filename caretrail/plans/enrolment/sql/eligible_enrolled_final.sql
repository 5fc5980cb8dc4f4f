-- uses: eligible_counts, enrolment_vintage_upsert
WITH lists AS (
    SELECT designacao, distrito,
        list(e ORDER BY provincia NULLS FIRST) FILTER (vintage = 'old') AS olds,
        list(e ORDER BY provincia NULLS FIRST) FILTER (vintage = 'new') AS news
    FROM eligible_counts e
    GROUP BY ALL
), pairs AS (
    SELECT designacao, distrito, olds[least(n, len(olds))] AS a, news[least(n, len(news))] AS b
    FROM (SELECT *, unnest(generate_series(1, greatest(len(olds), len(news)))) AS n FROM lists)
)
SELECT DISTINCT
    coalesce(u.designacao, p.designacao) AS designacao,
    coalesce(u.distrito, p.distrito) AS distrito,
    CASE
        WHEN found_in IS NOT NULL THEN u.provincia
        WHEN a.vintage IS NOT NULL THEN a.provincia
        ELSE b.provincia
    END AS provincia,
    hdd, enrol3mo, enrol6mo, greatest(a.n_eligible, b.n_eligible) AS n_eligible
FROM pairs p
FULL JOIN enrolment_vintage_upsert u
    ON u.designacao IS NOT DISTINCT FROM p.designacao AND u.distrito IS NOT DISTINCT FROM p.distrito
