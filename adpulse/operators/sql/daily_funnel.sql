-- Funnel counts and won revenue per (date, campaign) over every conversion row.
SELECT conversion_date AS date, campaign_id,
       count(*) AS total_conversions,
       count(*) FILTER (WHERE conversion_type = 'MQL') AS mql_count,
       count(*) FILTER (WHERE conversion_type = 'Demo Request') AS demo_request_count,
       count(*) FILTER (WHERE conversion_type = 'Trial Sign-up') AS trial_count,
       count(*) FILTER (WHERE conversion_type = 'Closed Won') AS closed_won_count,
       CAST(coalesce(sum(CASE WHEN conversion_type = 'Closed Won' THEN CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) ELSE 0 END), 0) AS DOUBLE) AS attributed_revenue
FROM conversion_raw
GROUP BY conversion_date, campaign_id
