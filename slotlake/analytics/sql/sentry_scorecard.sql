SELECT meta_network_name, meta_client_name, count(*) AS votes_seen,
    count(*) FILTER (lag = 0) AS seen_first, count(*) FILTER (witnesses = 1) AS seen_alone,
    avg(lag) AS mean_lag_ms, max(lag) AS max_lag_ms
FROM {{vote_lags}}
GROUP BY ALL
