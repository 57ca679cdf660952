-- Share of acquired users reaching Closed Won per acquiring channel and cohort month.
WITH e AS (SELECT * FROM conversion_raw WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL),
a AS (
  SELECT user_id, conversion_date AS ad, CAST(date_trunc('month', conversion_date) AS DATE) AS cm, campaign_id AS cc FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY conversion_date, conversion_id ASC NULLS LAST,
                                 campaign_id ASC NULLS LAST, conversion_type ASC NULLS LAST) AS rn FROM e) WHERE rn = 1),
u AS (
  SELECT a.user_id, a.ad, a.cm, a.cc, min(CASE WHEN e.conversion_type = 'Closed Won' THEN e.conversion_date END) AS won_date,
         sum(CASE WHEN e.conversion_type = 'Closed Won' THEN CAST(coalesce(e.revenue, 0) AS DECIMAL(18,2)) END) AS won_rev
  FROM a JOIN e USING (user_id) GROUP BY 1, 2, 3, 4),
dim AS (SELECT campaign_id, max(channel) AS channel FROM marketing_perf_raw GROUP BY 1)
SELECT dim.channel AS acquisition_channel, cm AS acquisition_cohort_month, count(*) AS acquired_users, count(won_date) AS won_users,
       round(CAST(count(won_date) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) * 100.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE AS win_rate_pct,
       CAST(coalesce(sum(won_rev), 0) AS DOUBLE) AS won_revenue
FROM u LEFT JOIN dim ON u.cc = dim.campaign_id GROUP BY 1, 2
