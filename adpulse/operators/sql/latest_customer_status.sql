-- Latest status change per customer with its segment, paying flag and change count.
SELECT user_id, status_change_date, customer_status, monthly_recurring_revenue,
       CASE customer_status WHEN 'Churned' THEN 'Lost' WHEN 'Upgraded to Premium' THEN 'Expansion' WHEN 'Active Free Tier' THEN 'Free' ELSE 'Unknown' END AS customer_segment,
       NOT coalesce(customer_status = 'Active Free Tier', false) AS is_paying_customer,
       n AS status_events
FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
         row_number() OVER (PARTITION BY user_id ORDER BY status_change_date DESC, loaded_at DESC NULLS LAST,
                            customer_status DESC NULLS LAST, monthly_recurring_revenue DESC NULLS LAST) AS rn
  FROM crm_events_raw WHERE user_id IS NOT NULL AND status_change_date IS NOT NULL)
WHERE rn = 1
