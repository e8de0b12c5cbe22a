-- Excess rows over distinct non-NULL raw keys in each raw table (reference SQL over the raw tables as views).
SELECT 'bank_customers' AS table_name, 'customer_id' AS key_column, count(*) AS rows,
       count(DISTINCT customer_id) AS distinct_keys,
       count(*) - count(DISTINCT customer_id) AS dup_rows
FROM bank_customers
UNION ALL
SELECT 'bank_products' AS table_name, 'product_id' AS key_column, count(*) AS rows,
       count(DISTINCT product_id) AS distinct_keys,
       count(*) - count(DISTINCT product_id) AS dup_rows
FROM bank_products
UNION ALL
SELECT 'bank_transactions' AS table_name, 'transaction_id' AS key_column, count(*) AS rows,
       count(DISTINCT transaction_id) AS distinct_keys,
       count(*) - count(DISTINCT transaction_id) AS dup_rows
FROM bank_transactions
UNION ALL
SELECT 'bank_complaints' AS table_name, 'complaint_id' AS key_column, count(*) AS rows,
       count(DISTINCT complaint_id) AS distinct_keys,
       count(*) - count(DISTINCT complaint_id) AS dup_rows
FROM bank_complaints
UNION ALL
SELECT 'contact_interactions' AS table_name, 'interaction_id' AS key_column, count(*) AS rows,
       count(DISTINCT interaction_id) AS distinct_keys,
       count(*) - count(DISTINCT interaction_id) AS dup_rows
FROM contact_interactions
UNION ALL
SELECT 'call_transcripts' AS table_name, 'transcript_id' AS key_column, count(*) AS rows,
       count(DISTINCT transcript_id) AS distinct_keys,
       count(*) - count(DISTINCT transcript_id) AS dup_rows
FROM call_transcripts
UNION ALL
SELECT 'satisfaction_surveys' AS table_name, 'survey_id' AS key_column, count(*) AS rows,
       count(DISTINCT survey_id) AS distinct_keys,
       count(*) - count(DISTINCT survey_id) AS dup_rows
FROM satisfaction_surveys
UNION ALL
SELECT 'campaign_sends' AS table_name, 'send_id' AS key_column, count(*) AS rows,
       count(DISTINCT send_id) AS distinct_keys,
       count(*) - count(DISTINCT send_id) AS dup_rows
FROM campaign_sends
UNION ALL
SELECT 'app_events' AS table_name, 'event_id' AS key_column, count(*) AS rows,
       count(DISTINCT event_id) AS distinct_keys,
       count(*) - count(DISTINCT event_id) AS dup_rows
FROM app_events
UNION ALL
SELECT 'fx_daily_rates' AS table_name, 'date|source_currency|target_currency' AS key_column, count(*) AS rows,
       count(DISTINCT (date, source_currency, target_currency)) FILTER (WHERE date IS NOT NULL AND source_currency IS NOT NULL AND target_currency IS NOT NULL) AS distinct_keys,
       count(*) - count(DISTINCT (date, source_currency, target_currency)) FILTER (WHERE date IS NOT NULL AND source_currency IS NOT NULL AND target_currency IS NOT NULL) AS dup_rows
FROM fx_daily_rates
UNION ALL
SELECT 'service_agents' AS table_name, 'agent_id' AS key_column, count(*) AS rows,
       count(DISTINCT agent_id) AS distinct_keys,
       count(*) - count(DISTINCT agent_id) AS dup_rows
FROM service_agents
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_id' AS key_column, count(*) AS rows,
       count(DISTINCT campaign_id) AS distinct_keys,
       count(*) - count(DISTINCT campaign_id) AS dup_rows
FROM marketing_campaigns
