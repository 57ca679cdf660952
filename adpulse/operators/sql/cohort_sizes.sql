-- Acquired users per cohort month and acquiring campaign.
WITH e AS (SELECT * FROM conversion_raw WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL),
a AS (
  SELECT user_id, CAST(date_trunc('month', conversion_date) AS DATE) AS cm, campaign_id AS cc FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY conversion_date, conversion_id ASC NULLS LAST,
                                 campaign_id ASC NULLS LAST, conversion_type ASC NULLS LAST) AS rn FROM e) WHERE rn = 1)
SELECT cm AS acquisition_cohort_month, cc AS acquisition_campaign_id, count(*) AS total_cohort_users FROM a GROUP BY 1, 2
