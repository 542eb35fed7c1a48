-- Per product name and day: production records, quantity, and the sensor
-- readings reported that day (views registered by plans.outputs.sql_over_views).
WITH made AS (
  SELECT name, to_date(date) AS day, count(*) AS records, sum(CAST(quantity AS BIGINT)) AS quantity
  FROM production
  GROUP BY name, to_date(date)
),
sensed AS (
  SELECT to_date(timestampadd(SECOND, ts, TIMESTAMP_NTZ'1970-01-01 00:00:00')) AS day,
         count(*) AS readings
  FROM readings
  GROUP BY 1
)
SELECT made.name, made.day, made.records, made.quantity, coalesce(sensed.readings, 0) AS readings
FROM made LEFT JOIN sensed ON made.day = sensed.day
