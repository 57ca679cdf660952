-- Latest-loaded row per conversion id, ties to the greatest revenue, type, date, campaign, user.
SELECT conversion_id, conversion_date, campaign_id, user_id, conversion_type, revenue, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY loaded_at DESC NULLS LAST, revenue DESC NULLS LAST,
                               conversion_type DESC NULLS LAST, conversion_date DESC NULLS LAST,
                               campaign_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM conversion_raw WHERE conversion_id IS NOT NULL)
WHERE rn = 1
