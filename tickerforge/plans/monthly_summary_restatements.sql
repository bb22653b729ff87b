-- The monthly summary at each publication that restated it: every publication is built in full, then compared.
WITH bars AS (
    SELECT symbol, CAST(date AS DATE) AS date, open_price, high_price, low_price, close_price, volume,
           _airbyte_extracted_at AS seen_at, _airbyte_raw_id AS raw_id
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
), publications AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(_airbyte_extracted_at)) + INTERVAL 1 MONTH,
                                       date_trunc('month', max(_airbyte_extracted_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS published_on
    FROM raw_price_data
), published AS (
    SELECT p.published_on, b.* FROM publications p JOIN bars b ON b.seen_at < p.published_on
    QUALIFY row_number() OVER (PARTITION BY p.published_on, symbol, date ORDER BY seen_at DESC, raw_id DESC) = 1
), compared AS (
    SELECT n.*, o.symbol IS NULL AS added,
           o.symbol IS NOT NULL AND (n.open_price, n.high_price, n.low_price, n.close_price, n.volume)
               IS DISTINCT FROM (o.open_price, o.high_price, o.low_price, o.close_price, o.volume) AS revised
    FROM published n LEFT JOIN published o
      ON o.published_on = n.published_on - INTERVAL 1 MONTH AND o.symbol = n.symbol AND o.date = n.date
)
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, published_on, count(*) AS days,
       count(*) FILTER (WHERE revised) AS revised_days, avg(open_price) AS avg_open_price,
       avg(close_price) AS avg_close_price, avg(volume) AS avg_volume
FROM compared
GROUP BY 1, 2, 3
HAVING bool_or(added OR revised)
