-- Header fingerprints per raw table with files, rows and first and last ingestion (reference SQL over the raw tables as views).
SELECT 'bank_customers' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM bank_customers GROUP BY _schema_hash
UNION ALL
SELECT 'bank_products' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM bank_products GROUP BY _schema_hash
UNION ALL
SELECT 'bank_transactions' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM bank_transactions GROUP BY _schema_hash
UNION ALL
SELECT 'bank_complaints' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM bank_complaints GROUP BY _schema_hash
UNION ALL
SELECT 'contact_interactions' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM contact_interactions GROUP BY _schema_hash
UNION ALL
SELECT 'call_transcripts' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM call_transcripts GROUP BY _schema_hash
UNION ALL
SELECT 'satisfaction_surveys' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM satisfaction_surveys GROUP BY _schema_hash
UNION ALL
SELECT 'campaign_sends' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM campaign_sends GROUP BY _schema_hash
UNION ALL
SELECT 'app_events' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM app_events GROUP BY _schema_hash
UNION ALL
SELECT 'fx_daily_rates' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM fx_daily_rates GROUP BY _schema_hash
UNION ALL
SELECT 'service_agents' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM service_agents GROUP BY _schema_hash
UNION ALL
SELECT 'marketing_campaigns' AS table_name, _schema_hash AS schema_hash, count(DISTINCT _source_file) AS files, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM marketing_campaigns GROUP BY _schema_hash
