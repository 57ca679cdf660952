-- Campaign-months with dated spend rows and no budget row.
WITH m AS (
  SELECT campaign_id, CAST(date_trunc('month', date) AS DATE) AS budget_month, count(DISTINCT date) AS campaign_days,
         CAST(sum(CAST(coalesce(spend, 0) AS DECIMAL(18,2))) AS DOUBLE) AS month_spend
  FROM marketing_perf_raw WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT * FROM m
WHERE NOT EXISTS (SELECT 1 FROM campaign_budgets_dim b WHERE b.campaign_id = m.campaign_id AND b.budget_month = m.budget_month)
