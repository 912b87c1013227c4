SELECT
    to_timestamp(floor(epoch_us(started_at) / 600e6) * 600) AS window_start,
    count(*) AS n_attempts,
    count(*) FILTER (error IS NULL AND http_status < 400) AS n_good,
    count(*) FILTER (error = 'timeout' OR (error IS NULL AND http_status = 504)) AS n_deferred,
    n_attempts - n_good - n_deferred AS n_failed,
    count(*) FILTER (attempt > 1) AS n_retries,
    avg(elapsed_ms) AS mean_ms
FROM (SELECT DISTINCT * FROM fetch_attempts)
GROUP BY window_start
