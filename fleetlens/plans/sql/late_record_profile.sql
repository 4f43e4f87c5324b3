-- Records per partition by whole seconds behind the greatest earlier record time.
WITH records AS (
  SELECT DISTINCT partition, "offset" AS o, epoch_us("timestamp") AS t FROM vehicle_messages
),
lags AS (
  SELECT partition, greatest(0, COALESCE(max(t) OVER (PARTITION BY partition ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0)) AS lag
  FROM records
),
counts AS (SELECT partition, (lag + 999999) // 1000000 AS lag_s, count(*) AS records FROM lags GROUP BY ALL)
SELECT partition, lag_s, records,
       CAST(COALESCE(sum(records) OVER (PARTITION BY partition ORDER BY lag_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS records_beyond
FROM counts
