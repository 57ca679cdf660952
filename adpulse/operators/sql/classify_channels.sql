-- Spend type and paid flag by exact channel label.
SELECT date, campaign_id, channel, loaded_at,
       CASE WHEN channel IN ('Organic Search', 'Email') THEN 'Zero-Cost' WHEN channel = 'Events' THEN 'Bursty' ELSE 'Paid' END AS channel_spend_type,
       NOT coalesce(channel IN ('Organic Search', 'Email'), false) AS is_paid_channel
FROM marketing_perf_raw
