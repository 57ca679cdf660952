-- Every performance row with the same-day funnel of its campaign (zero when none).
WITH f AS (
  SELECT conversion_date AS date, campaign_id,
         count(*) AS total_conversions,
         count(*) FILTER (WHERE conversion_type = 'MQL') AS mql_count,
         count(*) FILTER (WHERE conversion_type = 'Demo Request') AS demo_request_count,
         count(*) FILTER (WHERE conversion_type = 'Trial Sign-up') AS trial_count,
         count(*) FILTER (WHERE conversion_type = 'Closed Won') AS closed_won_count,
         CAST(coalesce(sum(CASE WHEN conversion_type = 'Closed Won' THEN CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) ELSE 0 END), 0) AS DOUBLE) AS attributed_revenue
  FROM conversion_raw GROUP BY 1, 2)
SELECT p.date, p.campaign_id, p.channel, p.source_medium, p.impressions, p.clicks, p.spend, p.sessions, p.loaded_at,
       coalesce(f.total_conversions, 0) AS total_conversions, coalesce(f.mql_count, 0) AS mql_count,
       coalesce(f.demo_request_count, 0) AS demo_request_count, coalesce(f.trial_count, 0) AS trial_count,
       coalesce(f.closed_won_count, 0) AS closed_won_count, coalesce(f.attributed_revenue, 0.0::DOUBLE) AS attributed_revenue
FROM marketing_perf_raw p LEFT JOIN f ON p.date = f.date AND p.campaign_id = f.campaign_id
