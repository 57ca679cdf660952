-- Running spend per campaign and month, ordered by date then channel.
WITH d AS (
  SELECT date, CAST(date_trunc('month', date) AS DATE) AS budget_month, campaign_id, channel,
         sum(CAST(coalesce(spend, 0) AS DECIMAL(18,2))) AS x
  FROM marketing_perf_raw GROUP BY date, campaign_id, channel)
SELECT date, budget_month, campaign_id, channel, CAST(x AS DOUBLE) AS daily_actual_spend,
       CAST(sum(x) OVER (PARTITION BY campaign_id, budget_month ORDER BY date ASC NULLS FIRST, channel ASC NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_mtd_spend,
       CAST(day(date) AS BIGINT) AS day_of_month, CAST(day(last_day(date)) AS BIGINT) AS total_days_in_month
FROM d
