-- Every identified conversion event with its user's cohort and cohort age in months.
WITH e AS (SELECT * FROM conversion_raw WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL),
a AS (
  SELECT user_id, CAST(date_trunc('month', conversion_date) AS DATE) AS cm, campaign_id AS cc, conversion_type AS ct FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY conversion_date, conversion_id ASC NULLS LAST,
                                 campaign_id ASC NULLS LAST, conversion_type ASC NULLS LAST) AS rn FROM e) WHERE rn = 1)
SELECT e.conversion_id, e.conversion_date, e.user_id, e.conversion_type, coalesce(e.revenue, 0.0::DOUBLE) AS revenue,
       a.cm AS acquisition_cohort_month, a.cc AS acquisition_campaign_id, a.ct AS acquisition_conversion_type,
       CAST((year(e.conversion_date) - year(a.cm)) * 12 + (month(e.conversion_date) - month(a.cm)) AS BIGINT) AS cohort_age_month
FROM e JOIN a USING (user_id)
