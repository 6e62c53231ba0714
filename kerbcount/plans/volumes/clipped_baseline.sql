WITH RECURSIVE passes AS (
    SELECT station_id, is_weekend, hour_of_day, count(*) AS at_first, list(volume::HUGEINT) AS kept
    FROM station_counts GROUP BY 1, 2, 3
    UNION ALL
    SELECT station_id, is_weekend, hour_of_day, at_first, within
    FROM (
        SELECT *, [v FOR v IN kept IF (n * v - s) * (n * v - s) <= 9 * (n * q - s * s)] AS within
        FROM (
            SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([v * v FOR v IN kept]) AS q
            FROM passes
        )
    )
    WHERE len(within) < n
)
SELECT station_id, is_weekend, hour_of_day, len(p.kept) AS kept, at_first - len(p.kept) AS removed,
    list_avg(p.kept) AS mean_volume, list_min(p.kept)::INTEGER AS min_volume,
    list_max(p.kept)::INTEGER AS max_volume
FROM passes p
QUALIFY removed = max(removed) OVER (PARTITION BY station_id, is_weekend, hour_of_day)
