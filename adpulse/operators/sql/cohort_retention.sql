-- Active users as a share of the original cohort per age.
WITH e AS (SELECT * FROM conversion_raw WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL),
a AS (
  SELECT user_id, CAST(date_trunc('month', conversion_date) AS DATE) AS cm, campaign_id AS cc FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY conversion_date, conversion_id ASC NULLS LAST,
                                 campaign_id ASC NULLS LAST, conversion_type ASC NULLS LAST) AS rn FROM e) WHERE rn = 1),
l AS (
  SELECT e.user_id, e.conversion_type, CAST(coalesce(e.revenue, 0) AS DECIMAL(18,2)) AS rev, a.cm, a.cc,
         (year(e.conversion_date) - year(a.cm)) * 12 + (month(e.conversion_date) - month(a.cm)) AS age
  FROM e JOIN a USING (user_id)),
act AS (
  SELECT cm, cc, age, count(DISTINCT user_id) AS active, sum(rev) AS gross,
         coalesce(sum(CASE WHEN conversion_type = 'Closed Won' THEN rev END), 0) AS won,
         count(*) FILTER (WHERE conversion_type = 'Closed Won') AS wins
  FROM l GROUP BY 1, 2, 3),
sz AS (SELECT cm, cc, count(*) AS size FROM a GROUP BY 1, 2),
dim AS (SELECT campaign_id, max(channel) AS channel FROM marketing_perf_raw GROUP BY 1),
r AS (
  SELECT act.*, sz.size,
         CAST(sum(gross) OVER w AS DOUBLE) AS run_gross, CAST(sum(won) OVER w AS DOUBLE) AS run_won
  FROM act LEFT JOIN sz ON act.cm = sz.cm AND act.cc = sz.cc
  WINDOW w AS (PARTITION BY act.cm, act.cc ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT cm AS acquisition_cohort_month, cc AS acquisition_campaign_id, CAST(age AS BIGINT) AS cohort_age_month, size AS total_cohort_users,
       active AS active_users_in_period,
       round(CAST(active AS DOUBLE) / NULLIF(CAST(size AS DOUBLE), 0) * 100.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE AS retention_rate_pct
FROM r
