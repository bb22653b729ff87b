-- Per symbol and current grade: firms holding it and their share of the symbol's firms.
WITH ratings AS (
    SELECT symbol, firm, from_grade, to_grade, action, CAST(date AS DATE) AS date
    FROM (
        SELECT
        coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
        coalesce(json_extract_string(_airbyte_data, '$.firm'), '') AS firm,
        coalesce(json_extract_string(_airbyte_data, '$.to_grade'), '') AS to_grade,
        coalesce(json_extract_string(_airbyte_data, '$.from_grade'), '') AS from_grade,
        coalesce(json_extract_string(_airbyte_data, '$.action'), '') AS action,
        coalesce(json_extract_string(_airbyte_data, '$.date'), '') AS date,
        _airbyte_extracted_at, _airbyte_raw_id
        FROM raw_upgrades_downgrades
    )
    WHERE CAST(date AS DATE) >= DATE '2023-01-01' AND CAST(date AS DATE) < DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, firm, date
                               ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
), latest AS (
    SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY symbol, firm ORDER BY date DESC) = 1
), counts AS (
    SELECT symbol, to_grade AS grade, count(*) AS firms FROM latest GROUP BY 1, 2
)
SELECT symbol, grade, firms, firms / sum(firms) OVER (PARTITION BY symbol) AS share
FROM counts
