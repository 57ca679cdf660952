-- The 12-column pacing mart: MTD spend against a linear target of the month's budget.
WITH d AS (
  SELECT date, CAST(date_trunc('month', date) AS DATE) AS budget_month, campaign_id, channel,
         sum(CAST(coalesce(spend, 0) AS DECIMAL(18,2))) AS x
  FROM marketing_perf_raw GROUP BY date, campaign_id, channel),
m AS (
  SELECT *, CAST(sum(x) OVER (PARTITION BY campaign_id, budget_month ORDER BY date ASC NULLS FIRST, channel ASC NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS mtd,
         CAST(day(date) AS DOUBLE) AS dom, CAST(day(last_day(date)) AS DOUBLE) AS dim
  FROM d),
b AS (SELECT campaign_id, budget_month, max(monthly_allocated_budget) AS budget FROM campaign_budgets_dim GROUP BY 1, 2),
j AS (
  SELECT m.*, coalesce(b.budget, 0.0::DOUBLE) AS bud,
         CASE WHEN m.channel IN ('Organic Search', 'Email') THEN 'Zero-Cost' WHEN m.channel = 'Events' THEN 'Bursty' ELSE 'Paid' END AS st
  FROM m LEFT JOIN b ON m.campaign_id = b.campaign_id AND m.budget_month = b.budget_month),
t AS (SELECT *, round(bud / dim * dom * 100.0::DOUBLE) / 100.0::DOUBLE AS target FROM j)
SELECT date, budget_month, campaign_id, channel, st AS channel_spend_type, CAST(x AS DOUBLE) AS daily_actual_spend,
       round(mtd * 100.0::DOUBLE) / 100.0::DOUBLE AS cumulative_mtd_spend,
       target AS target_linear_mtd_spend, bud AS monthly_allocated_budget,
       coalesce(round(mtd / NULLIF(bud, 0) * 100.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE, 0.0::DOUBLE) AS monthly_budget_burn_pct,
       round((mtd - target) * 100.0::DOUBLE) / 100.0::DOUBLE AS budget_variance_amount,
       CASE WHEN st = 'Zero-Cost' THEN 'N/A (Zero-Cost Channel)'
            WHEN st = 'Bursty' AND mtd > target * 1.4::DOUBLE THEN 'OVERPACING (High Burn)'
            WHEN st = 'Bursty' AND mtd < target * 0.6::DOUBLE THEN 'UNDERPACING (Stalled)'
            WHEN st = 'Bursty' THEN 'OPTIMAL (Bursty Channel)'
            WHEN mtd > target * 1.15::DOUBLE THEN 'OVERPACING (High Burn)'
            WHEN mtd < target * 0.85::DOUBLE THEN 'UNDERPACING (Stalled)'
            ELSE 'OPTIMAL' END AS pacing_status_alert
FROM t
