-- uses: state_records
WITH parsed AS (
    SELECT response_id, position,
        if(json_type(record, 'state') = 'VARCHAR', record ->> 'state', NULL) AS state,
        try_strptime(regexp_extract(record ->> 'date', '^\d{8}$'), '%Y%m%d')::DATE AS date,
        [
            try_cast(
                regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
            )
            FOR text IN json_extract_string(record, [
                'positive', 'negative', 'hospitalizedCurrently', 'hospitalizedCumulative',
                'inIcuCurrently', 'onVentilatorCurrently', 'death', 'totalTestResults',
                'positiveRate'
            ])
        ] AS numbers,
        [if(number = trunc(number), try_cast(number AS BIGINT), NULL)
            FOR number IN numbers] AS wholes
    FROM state_records
)
SELECT response_id, position, state, date, wholes[1] AS positive, wholes[2] AS negative,
    wholes[3] AS hospitalized_currently, wholes[4] AS hospitalized_cumulative,
    wholes[5] AS in_icu_currently, wholes[6] AS on_ventilator_currently, wholes[7] AS death,
    wholes[8] AS total_test_results, if(isfinite(numbers[9]), numbers[9], NULL) AS positive_rate
FROM parsed
WHERE length(state) BETWEEN 1 AND 5 AND year(date) > 0
