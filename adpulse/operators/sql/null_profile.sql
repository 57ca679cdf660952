-- NULL counts and shares for every column of the five raw tables.
WITH u AS (
  SELECT 'marketing_perf_raw' AS table_name, c.column_name, c.null_count, c.row_count FROM (
    SELECT unnest([
      {'column_name': 'date', 'null_count': count(*) - count(date), 'row_count': count(*)},
      {'column_name': 'campaign_id', 'null_count': count(*) - count(campaign_id), 'row_count': count(*)},
      {'column_name': 'channel', 'null_count': count(*) - count(channel), 'row_count': count(*)},
      {'column_name': 'source_medium', 'null_count': count(*) - count(source_medium), 'row_count': count(*)},
      {'column_name': 'impressions', 'null_count': count(*) - count(impressions), 'row_count': count(*)},
      {'column_name': 'clicks', 'null_count': count(*) - count(clicks), 'row_count': count(*)},
      {'column_name': 'spend', 'null_count': count(*) - count(spend), 'row_count': count(*)},
      {'column_name': 'sessions', 'null_count': count(*) - count(sessions), 'row_count': count(*)},
      {'column_name': 'loaded_at', 'null_count': count(*) - count(loaded_at), 'row_count': count(*)}]) AS c
    FROM marketing_perf_raw)
  UNION ALL
  SELECT 'conversion_raw', c.column_name, c.null_count, c.row_count FROM (
    SELECT unnest([
      {'column_name': 'conversion_id', 'null_count': count(*) - count(conversion_id), 'row_count': count(*)},
      {'column_name': 'conversion_date', 'null_count': count(*) - count(conversion_date), 'row_count': count(*)},
      {'column_name': 'campaign_id', 'null_count': count(*) - count(campaign_id), 'row_count': count(*)},
      {'column_name': 'user_id', 'null_count': count(*) - count(user_id), 'row_count': count(*)},
      {'column_name': 'conversion_type', 'null_count': count(*) - count(conversion_type), 'row_count': count(*)},
      {'column_name': 'revenue', 'null_count': count(*) - count(revenue), 'row_count': count(*)},
      {'column_name': 'loaded_at', 'null_count': count(*) - count(loaded_at), 'row_count': count(*)}]) AS c
    FROM conversion_raw)
  UNION ALL
  SELECT 'crm_events_raw', c.column_name, c.null_count, c.row_count FROM (
    SELECT unnest([
      {'column_name': 'user_id', 'null_count': count(*) - count(user_id), 'row_count': count(*)},
      {'column_name': 'status_change_date', 'null_count': count(*) - count(status_change_date), 'row_count': count(*)},
      {'column_name': 'customer_status', 'null_count': count(*) - count(customer_status), 'row_count': count(*)},
      {'column_name': 'monthly_recurring_revenue', 'null_count': count(*) - count(monthly_recurring_revenue), 'row_count': count(*)},
      {'column_name': 'loaded_at', 'null_count': count(*) - count(loaded_at), 'row_count': count(*)}]) AS c
    FROM crm_events_raw)
  UNION ALL
  SELECT 'campaign_budgets_dim', c.column_name, c.null_count, c.row_count FROM (
    SELECT unnest([
      {'column_name': 'budget_month', 'null_count': count(*) - count(budget_month), 'row_count': count(*)},
      {'column_name': 'campaign_id', 'null_count': count(*) - count(campaign_id), 'row_count': count(*)},
      {'column_name': 'channel', 'null_count': count(*) - count(channel), 'row_count': count(*)},
      {'column_name': 'monthly_allocated_budget', 'null_count': count(*) - count(monthly_allocated_budget), 'row_count': count(*)}]) AS c
    FROM campaign_budgets_dim)
  UNION ALL
  SELECT 'spend_plan', c.column_name, c.null_count, c.row_count FROM (
    SELECT unnest([
      {'column_name': 'plan_id', 'null_count': count(*) - count(plan_id), 'row_count': count(*)},
      {'column_name': 'plan_date', 'null_count': count(*) - count(plan_date), 'row_count': count(*)},
      {'column_name': 'channel', 'null_count': count(*) - count(channel), 'row_count': count(*)},
      {'column_name': 'planned_spend', 'null_count': count(*) - count(planned_spend), 'row_count': count(*)},
      {'column_name': 'planned_impressions', 'null_count': count(*) - count(planned_impressions), 'row_count': count(*)}]) AS c
    FROM spend_plan))
SELECT table_name, column_name, CAST(row_count AS BIGINT) AS row_count, CAST(null_count AS BIGINT) AS null_count,
       round(CAST(null_count AS DOUBLE) / NULLIF(CAST(row_count AS DOUBLE), 0) * 100.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE AS null_pct
FROM u
