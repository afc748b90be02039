WITH sorted AS (
    SELECT meta_network_name, feed, count(*) AS n,
        list_sort(list(date_diff('second', slot_start_date_time, updated_date_time))) AS lags
    FROM {{slot_rows}}
    GROUP BY ALL
)
SELECT meta_network_name, feed, lags[(n * 50 + 99) // 100] AS p50_seconds,
    lags[(n * 95 + 99) // 100] AS p95_seconds, lags[(n * 99 + 99) // 100] AS p99_seconds,
    lags[n] AS max_seconds
FROM sorted
