-- Exchange-rate rows whose date parses and whose rate is a positive decimal (reference SQL over fx_daily_rates).
-- Dates are 'YYYY-MM-DD' (slashes accepted), optionally followed by a time of day that is ignored.
WITH norm AS (
    SELECT *,
           CASE WHEN regexp_matches(trim(date), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                THEN replace(trim(date), '/', '-') ELSE trim(date) END AS d
    FROM fx_daily_rates
), typed AS (
    SELECT CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(d AS DATE)
                WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
                THEN CAST(TRY_CAST(d AS TIMESTAMP) AS DATE) END AS rate_date,
           source_currency,
           target_currency,
           TRY_CAST(exchange_rate AS DECIMAL(12, 6)) AS exchange_rate,
           TRY_CAST(buy_rate AS DECIMAL(12, 6)) AS buy_rate,
           TRY_CAST(sell_rate AS DECIMAL(12, 6)) AS sell_rate,
           source AS rate_source,
           _batch_id,
           _source_file,
           _ingested_at
    FROM norm
)
SELECT * FROM typed WHERE rate_date IS NOT NULL AND exchange_rate > 0
