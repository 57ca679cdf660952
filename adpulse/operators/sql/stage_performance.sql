-- Dated performance rows with zero-filled measures and the paid flag.
SELECT date, campaign_id, channel, source_medium, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(spend, 0.0::DOUBLE) AS spend, coalesce(sessions, 0) AS sessions,
       NOT coalesce(channel IN ('Organic Search', 'Email'), false) AS is_paid_channel
FROM marketing_perf_raw WHERE date IS NOT NULL
