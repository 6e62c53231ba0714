WITH complete AS (
    SELECT station_id, hour_start::DATE AS day, sum(volume) AS total
    FROM station_hours WHERE NOT is_weekend GROUP BY 1, 2 HAVING count(*) = 24
), series AS (
    SELECT station_id, count(*) AS n, list(day ORDER BY day) AS dates,
        list(total ORDER BY day) AS totals
    FROM complete GROUP BY station_id HAVING count(*) >= 4
), splits AS (
    SELECT *, list_sum(totals[1:k]) AS head, list_sum(totals) AS whole
    FROM (SELECT *, unnest(range(1, n)) AS k FROM series)
)
SELECT station_id, n AS days, dates[k + 1] AS shift_date, k AS days_before,
    (head // k)::BIGINT AS avg_before, ((whole - head) // (n - k))::BIGINT AS avg_after
FROM splits
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY abs(n * head - k * whole) DESC, k) = 1
