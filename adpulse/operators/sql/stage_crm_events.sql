-- CRM changes with user and date, zero-filled MRR, paying flag and segment.
SELECT user_id, status_change_date, customer_status, CAST(coalesce(monthly_recurring_revenue, 0) AS DOUBLE) AS monthly_recurring_revenue,
       NOT coalesce(customer_status = 'Active Free Tier', false) AS is_paying_customer,
       CASE customer_status WHEN 'Churned' THEN 'Lost' WHEN 'Upgraded to Premium' THEN 'Expansion' WHEN 'Active Free Tier' THEN 'Free' ELSE 'Unknown' END AS customer_segment
FROM crm_events_raw WHERE user_id IS NOT NULL AND status_change_date IS NOT NULL
