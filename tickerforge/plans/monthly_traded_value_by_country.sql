-- Per country and month: banks, symbol-days and total close times volume.
WITH prices AS (
    SELECT symbol, CAST(date AS DATE) AS date, open_price, high_price, low_price, close_price, volume
    FROM (
        SELECT
        coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
        coalesce(json_extract_string(_airbyte_data, '$.date'), '') AS date,
        CASE WHEN json_type(_airbyte_data, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.open') AS DOUBLE) ELSE 0.0 END AS open_price,
        CASE WHEN json_type(_airbyte_data, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.high') AS DOUBLE) ELSE 0.0 END AS high_price,
        CASE WHEN json_type(_airbyte_data, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.low') AS DOUBLE) ELSE 0.0 END AS low_price,
        CASE WHEN json_type(_airbyte_data, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.close') AS DOUBLE) ELSE 0.0 END AS close_price,
        coalesce(CAST(trunc(TRY_CAST(json_extract_string(_airbyte_data, '$.volume') AS DECIMAL(38, 9))) AS BIGINT), 0)
            AS volume,
        _airbyte_extracted_at, _airbyte_raw_id
        FROM raw_price_data
    )
    WHERE CAST(date AS DATE) >= DATE '2023-01-01' AND CAST(date AS DATE) < DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, date
                               ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
),
profiles AS (
    SELECT symbol, industry, sector, country
    FROM (
        SELECT
        coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
        coalesce(json_extract_string(_airbyte_data, '$.industry'), '') AS industry,
        coalesce(json_extract_string(_airbyte_data, '$.sector'), '') AS sector,
        coalesce(json_extract_string(_airbyte_data, '$.city'), '') AS city,
        coalesce(json_extract_string(_airbyte_data, '$.phone'), '') AS phone,
        coalesce(json_extract_string(_airbyte_data, '$.state'), '') AS state,
        coalesce(json_extract_string(_airbyte_data, '$.country'), '') AS country,
        coalesce(json_extract_string(_airbyte_data, '$.website'), '') AS website,
        coalesce(json_extract_string(_airbyte_data, '$.address'), '') AS address,
        coalesce(CAST(trunc(TRY_CAST(json_extract_string(_airbyte_data, '$.employee_count') AS DECIMAL(38, 9))) AS BIGINT), 0)
            AS employee_count,
        _airbyte_extracted_at, _airbyte_raw_id
        FROM raw_basic_info
    )
    QUALIFY row_number() OVER (PARTITION BY symbol
                               ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
)
SELECT b.country, CAST(date_trunc('month', p.date) AS DATE) AS month, count(DISTINCT p.symbol) AS banks,
       count(*) AS days, sum(p.close_price * p.volume) AS traded_value
FROM prices p JOIN profiles b ON p.symbol = b.symbol
GROUP BY 1, 2
