-- Per (symbol, report date): holders, total shares, shares of the ten largest holders.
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
), ranked AS (
    SELECT symbol, date, shares, row_number() OVER (PARTITION BY symbol, date ORDER BY shares DESC) AS rk
    FROM holders
)
SELECT symbol, date, count(*) AS holders, CAST(sum(shares) AS BIGINT) AS total_shares,
       CAST(sum(CASE WHEN rk <= 10 THEN shares ELSE 0 END) AS BIGINT) AS top10_shares,
       CASE WHEN sum(shares) = 0 THEN NULL
            ELSE CAST(sum(CASE WHEN rk <= 10 THEN shares ELSE 0 END) AS DOUBLE) / CAST(sum(shares) AS DOUBLE) END
           AS top10_share
FROM ranked
GROUP BY 1, 2
