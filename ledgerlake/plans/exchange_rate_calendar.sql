-- Whether valid exchange rates hold twelve pairs on every day of a contiguous range (reference SQL over fx_daily_rates).
WITH norm AS (
    SELECT CASE WHEN regexp_matches(trim(date), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                THEN replace(trim(date), '/', '-') ELSE trim(date) END AS d,
           TRY_CAST(exchange_rate AS DECIMAL(12, 6)) AS exchange_rate
    FROM fx_daily_rates
), valid AS (
    SELECT rate_date FROM (
        SELECT CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(d AS DATE)
                    WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
                    THEN CAST(TRY_CAST(d AS TIMESTAMP) AS DATE) END AS rate_date,
               exchange_rate
        FROM norm)
    WHERE rate_date IS NOT NULL AND exchange_rate > 0
), agg AS (
    SELECT count(*) AS pairs, count(DISTINCT rate_date) AS days,
           coalesce(date_diff('day', min(rate_date), max(rate_date)) + 1, 0) AS span_days
    FROM valid
)
SELECT pairs, days, span_days, (pairs <> 12 * days OR days <> span_days) AS violated FROM agg
