WITH r AS (SELECT DISTINCT seq, env_id, ts FROM change_request WHERE ts IS NOT NULL),
w AS (
  SELECT seq, env_id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM r)
SELECT seq, env_id, ts, prior_max_ts, (epoch_us(prior_max_ts) - epoch_us(ts)) // 1000000 AS lag_seconds
FROM w WHERE ts < prior_max_ts
