-- LinkedIn and Google adstock over the two previous dates.
WITH mm AS (
WITH fact AS (
WITH f AS (
  SELECT conversion_date AS date, campaign_id,
         count(*) AS total_conversions,
         count(*) FILTER (WHERE conversion_type = 'MQL') AS mql_count,
         count(*) FILTER (WHERE conversion_type = 'Demo Request') AS demo_request_count,
         count(*) FILTER (WHERE conversion_type = 'Trial Sign-up') AS trial_count,
         count(*) FILTER (WHERE conversion_type = 'Closed Won') AS closed_won_count,
         CAST(coalesce(sum(CASE WHEN conversion_type = 'Closed Won' THEN CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) ELSE 0 END), 0) AS DOUBLE) AS attributed_revenue
  FROM conversion_raw GROUP BY 1, 2),
j AS (
  SELECT p.*, coalesce(f.total_conversions, 0) AS total_conversions, coalesce(f.mql_count, 0) AS mql_count,
         coalesce(f.demo_request_count, 0) AS demo_request_count, coalesce(f.trial_count, 0) AS trial_count,
         coalesce(f.closed_won_count, 0) AS closed_won_count, coalesce(f.attributed_revenue, 0.0::DOUBLE) AS attributed_revenue,
         coalesce(p.spend, 0.0::DOUBLE) AS s, NOT coalesce(p.channel IN ('Organic Search', 'Email'), false) AS paid
  FROM marketing_perf_raw p LEFT JOIN f ON p.date = f.date AND p.campaign_id = f.campaign_id)
SELECT date, campaign_id, channel, source_medium, paid AS is_paid_channel, impressions, clicks, sessions, spend,
       spend AS platform_reported_spend, s AS analytical_spend,
       greatest(coalesce(clicks, 0) - coalesce(sessions, 0), 0) AS click_dropoff_volume,
       total_conversions, mql_count, demo_request_count, trial_count, closed_won_count, attributed_revenue,
       round(CAST(clicks AS DOUBLE) / NULLIF(CAST(impressions AS DOUBLE), 0) * 100.0::DOUBLE * 10000.0::DOUBLE) / 10000.0::DOUBLE AS click_through_rate,
       round(s / NULLIF(CAST(clicks AS DOUBLE), 0) * 100.0::DOUBLE) / 100.0::DOUBLE AS cost_per_click,
       round(CAST(total_conversions AS DOUBLE) / NULLIF(CAST(sessions AS DOUBLE), 0) * 100.0::DOUBLE * 10000.0::DOUBLE) / 10000.0::DOUBLE AS conversion_rate,
       round(s / NULLIF(CAST(mql_count AS DOUBLE), 0) * 100.0::DOUBLE) / 100.0::DOUBLE AS cost_per_mql,
       round(s / NULLIF(CAST(demo_request_count AS DOUBLE), 0) * 100.0::DOUBLE) / 100.0::DOUBLE AS cost_per_demo,
       round(CAST(sum(CAST(s AS DECIMAL(18,2))) OVER w AS DOUBLE) / CAST(count(*) OVER w AS DOUBLE) * 100.0::DOUBLE) / 100.0::DOUBLE AS rolling_7day_avg_spend,
       CASE WHEN paid THEN round(s / NULLIF(CAST(closed_won_count AS DOUBLE), 0) * 100.0::DOUBLE) / 100.0::DOUBLE END AS cac,
       CASE WHEN paid THEN round(attributed_revenue / NULLIF(s, 0) * 10000.0::DOUBLE) / 10000.0::DOUBLE END AS roas
FROM j
WINDOW w AS (PARTITION BY campaign_id ORDER BY date ASC NULLS FIRST, loaded_at ASC NULLS FIRST, spend ASC NULLS FIRST, channel ASC NULLS FIRST, source_medium ASC NULLS FIRST, impressions ASC NULLS FIRST, clicks ASC NULLS FIRST, sessions ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
daily AS (
SELECT date,
  CAST(sum(CAST(CASE WHEN channel = 'LinkedIn Ads' THEN spend ELSE 0 END AS DECIMAL(18,2))) AS DOUBLE) AS spend_linkedin,
  CAST(sum(CAST(CASE WHEN channel = 'Google Ads' THEN spend ELSE 0 END AS DECIMAL(18,2))) AS DOUBLE) AS spend_google,
  CAST(sum(CAST(CASE WHEN channel = 'Organic Search' THEN spend ELSE 0 END AS DECIMAL(18,2))) AS DOUBLE) AS spend_organic,
  CAST(sum(CAST(CASE WHEN starts_with(channel, 'Email') THEN spend ELSE 0 END AS DECIMAL(18,2))) AS DOUBLE) AS spend_email,
  CAST(sum(CAST(CASE WHEN channel = 'Events' THEN spend ELSE 0 END AS DECIMAL(18,2))) AS DOUBLE) AS spend_events,
  CAST(sum(CASE WHEN channel = 'LinkedIn Ads' THEN impressions ELSE 0 END) AS BIGINT) AS impressions_linkedin,
  CAST(sum(CASE WHEN channel = 'Google Ads' THEN impressions ELSE 0 END) AS BIGINT) AS impressions_google,
  CAST(sum(CASE WHEN channel = 'Organic Search' THEN impressions ELSE 0 END) AS BIGINT) AS impressions_organic,
  CAST(sum(CASE WHEN starts_with(channel, 'Email') THEN impressions ELSE 0 END) AS BIGINT) AS impressions_email,
  CAST(sum(CASE WHEN channel = 'Events' THEN impressions ELSE 0 END) AS BIGINT) AS impressions_events,
  CAST(sum(CAST(attributed_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM fact GROUP BY date)
SELECT date, spend_linkedin, spend_google, spend_organic, spend_email, spend_events, impressions_linkedin,
       impressions_google, impressions_organic, impressions_email, impressions_events, total_revenue,
       round((spend_linkedin + 0.7::DOUBLE * lag(spend_linkedin, 1, 0.0::DOUBLE) OVER w + 0.49::DOUBLE * lag(spend_linkedin, 2, 0.0::DOUBLE) OVER w) * 100.0::DOUBLE) / 100.0::DOUBLE AS adstock_spend_linkedin,
       round((spend_google + 0.6::DOUBLE * lag(spend_google, 1, 0.0::DOUBLE) OVER w + 0.36::DOUBLE * lag(spend_google, 2, 0.0::DOUBLE) OVER w) * 100.0::DOUBLE) / 100.0::DOUBLE AS adstock_spend_google
FROM daily WINDOW w AS (ORDER BY date ASC NULLS FIRST)
)
SELECT date, spend_linkedin, spend_google, adstock_spend_linkedin, adstock_spend_google FROM mm
