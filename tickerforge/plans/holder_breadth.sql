-- Per holder over its latest positions: banks, total shares and value, latest report date.
WITH holders AS (
    SELECT symbol, holder, shares, value, CAST(date AS DATE) AS date
    FROM (
        SELECT
        coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
        coalesce(json_extract_string(_airbyte_data, '$.holder'), '') AS holder,
        coalesce(CAST(trunc(TRY_CAST(json_extract_string(_airbyte_data, '$.shares') AS DECIMAL(38, 9))) AS BIGINT), 0)
            AS shares,
        CASE WHEN json_type(_airbyte_data, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.value') AS DOUBLE) ELSE 0.0 END AS value,
        coalesce(json_extract_string(_airbyte_data, '$.date'), '') AS date,
        _airbyte_extracted_at, _airbyte_raw_id
        FROM raw_holders
    )
    WHERE CAST(date AS DATE) >= DATE '2023-01-01' AND CAST(date AS DATE) < DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, holder, date
                               ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
), latest AS (
    SELECT * FROM holders QUALIFY row_number() OVER (PARTITION BY symbol, holder ORDER BY date DESC) = 1
)
SELECT holder, count(*) AS banks, CAST(sum(shares) AS BIGINT) AS total_shares, sum(value) AS total_value,
       max(date) AS latest_date
FROM latest
GROUP BY 1
