-- uses: dispensing_counts, pickup_rows
SELECT r.provincia, r.distrito, raw_rows, reported_pickups, reported_dates,
    raw_rows - reported_pickups AS merged_rows, reported_dates / reported_pickups AS date_share
FROM (
    SELECT provincia, distrito,
        sum(n_pickups)::BIGINT AS reported_pickups, sum(n_dates)::BIGINT AS reported_dates
    FROM dispensing_counts GROUP BY ALL
) r
JOIN (
    SELECT provincia, distrito, sum(copies)::BIGINT AS raw_rows
    FROM pickup_rows
    JOIN (SELECT DISTINCT accessfilepath, provincia, distrito FROM t_hdd) USING (accessfilepath)
    WHERE datatarv >= DATE '2015-10-01'
    GROUP BY ALL
) s ON r.provincia = s.provincia AND r.distrito IS NOT DISTINCT FROM s.distrito
