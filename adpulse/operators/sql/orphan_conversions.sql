-- Campaign-days with conversions and no performance row.
WITH c AS (
  SELECT conversion_date AS date, campaign_id, count(*) AS conversions,
         count(*) FILTER (WHERE conversion_type = 'Closed Won') AS closed_won_count,
         CAST(coalesce(sum(CASE WHEN conversion_type = 'Closed Won' THEN CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS unattributed_revenue
  FROM conversion_raw WHERE conversion_date IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM marketing_perf_raw p WHERE p.date = c.date AND p.campaign_id = c.campaign_id)
