-- The points that the sentries are clustered by.
SELECT meta_network_name, meta_client_name,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_lag_ms,
    list(lag ORDER BY lag)[(count(*) * 9 + 9) // 10] AS p90_lag_ms
FROM {{vote_lags}}
GROUP BY ALL
