-- Every spelling of a name in silver, and the spelling of the same name that is used most.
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
),
ratings AS (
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
), profiles AS (
    SELECT coalesce(json_extract_string(_airbyte_data, '$.industry'), '') AS industry
    FROM raw_basic_info
    QUALIFY row_number() OVER (PARTITION BY coalesce(json_extract_string(_airbyte_data, '$.symbol'), '')
                               ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
), used AS (
    SELECT field, spelling, count(*) AS uses, regexp_replace(lower(spelling), '[^\p{L}\p{M}\p{Nd}]', '', 'g') AS core
    FROM (SELECT 'holder' AS field, holder AS spelling FROM holders UNION ALL SELECT 'firm', firm FROM ratings
          UNION ALL SELECT 'grade', from_grade FROM ratings UNION ALL SELECT 'grade', to_grade FROM ratings
          UNION ALL SELECT 'industry', industry FROM profiles)
    GROUP BY 1, 2
)
SELECT field, spelling, CASE WHEN core = '' THEN spelling ELSE
           first_value(spelling) OVER (PARTITION BY field, core ORDER BY uses DESC, encode(spelling)) END AS standard, uses
FROM used
