-- Typed marketing campaigns without blank keys, repeats kept (reference SQL over marketing_campaigns).
WITH norm AS (
    SELECT *,
           CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                THEN replace(trim(start_date), '/', '-') ELSE trim(start_date) END AS sd,
           CASE WHEN regexp_matches(trim(end_date), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                THEN replace(trim(end_date), '/', '-') ELSE trim(end_date) END AS ed
    FROM marketing_campaigns
)
SELECT nullif(trim(campaign_id), '') AS campaign_id,
       campaign_name,
       nullif(description, '') AS description,
       campaign_type,
       campaign_objective,
       nullif(promoted_product, '') AS promoted_product,
       nullif(target_segment, '') AS target_segment,
       nullif(target_country, '') AS target_country,
       CASE WHEN regexp_matches(sd, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(sd AS DATE)
            WHEN regexp_matches(sd, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
            THEN CAST(TRY_CAST(sd AS TIMESTAMP) AS DATE) END AS start_date,
       CASE WHEN regexp_matches(ed, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(ed AS DATE)
            WHEN regexp_matches(ed, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
            THEN CAST(TRY_CAST(ed AS TIMESTAMP) AS DATE) END AS end_date,
       TRY_CAST(budget AS DECIMAL(12, 2)) AS budget,
       campaign_status,
       TRY_CAST(expected_conversion_rate AS DECIMAL(5, 2)) AS expected_conversion_rate,
       _batch_id,
       _source_file,
       _ingested_at
FROM norm
WHERE nullif(trim(campaign_id), '') IS NOT NULL
