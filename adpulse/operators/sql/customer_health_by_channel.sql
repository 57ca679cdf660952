-- Churn share and current MRR of CRM customers per acquiring channel.
WITH e AS (SELECT * FROM conversion_raw WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL),
a AS (
  SELECT user_id, conversion_date AS ad, CAST(date_trunc('month', conversion_date) AS DATE) AS cm, campaign_id AS cc FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY conversion_date, conversion_id ASC NULLS LAST,
                                 campaign_id ASC NULLS LAST, conversion_type ASC NULLS LAST) AS rn FROM e) WHERE rn = 1),
u AS (
  SELECT a.user_id, a.ad, a.cm, a.cc, min(CASE WHEN e.conversion_type = 'Closed Won' THEN e.conversion_date END) AS won_date,
         sum(CASE WHEN e.conversion_type = 'Closed Won' THEN CAST(coalesce(e.revenue, 0) AS DECIMAL(18,2)) END) AS won_rev
  FROM a JOIN e USING (user_id) GROUP BY 1, 2, 3, 4),
dim AS (SELECT campaign_id, max(channel) AS channel FROM marketing_perf_raw GROUP BY 1),
lcs AS (
SELECT user_id, status_change_date, customer_status, monthly_recurring_revenue,
       CASE customer_status WHEN 'Churned' THEN 'Lost' WHEN 'Upgraded to Premium' THEN 'Expansion' WHEN 'Active Free Tier' THEN 'Free' ELSE 'Unknown' END AS customer_segment,
       NOT coalesce(customer_status = 'Active Free Tier', false) AS is_paying_customer,
       n AS status_events
FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
         row_number() OVER (PARTITION BY user_id ORDER BY status_change_date DESC, loaded_at DESC NULLS LAST,
                            customer_status DESC NULLS LAST, monthly_recurring_revenue DESC NULLS LAST) AS rn
  FROM crm_events_raw WHERE user_id IS NOT NULL AND status_change_date IS NOT NULL)
WHERE rn = 1
)
SELECT dim.channel AS acquisition_channel, count(*) AS crm_customers, count(*) FILTER (WHERE lcs.customer_status = 'Churned') AS churned,
       round(CAST(count(*) FILTER (WHERE lcs.customer_status = 'Churned') AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) * 100.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE AS churn_pct,
       CAST(sum(coalesce(lcs.monthly_recurring_revenue, 0)) AS BIGINT) AS current_mrr
FROM lcs JOIN a USING (user_id) LEFT JOIN dim ON a.cc = dim.campaign_id GROUP BY 1
