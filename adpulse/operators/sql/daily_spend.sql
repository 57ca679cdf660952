-- Exact spend per (date, campaign, channel label) with its budget month.
SELECT date, CAST(date_trunc('month', date) AS DATE) AS budget_month, campaign_id, channel,
       CAST(sum(CAST(coalesce(spend, 0) AS DECIMAL(18,2))) AS DOUBLE) AS daily_actual_spend
FROM marketing_perf_raw GROUP BY date, campaign_id, channel
