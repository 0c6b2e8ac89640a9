-- Raw legs converted to the legs_by_month types by the text rules, with the
-- names of the columns that do not convert (DuckDB dialect).
WITH stripped AS (
    SELECT
        source_file,
        line_no,
        nullif(regexp_replace(flight_date, '^\s+|\s+$', '', 'g'), '') AS flight_date_t,
        carrier,
        nullif(regexp_replace(flight_number, '^\s+|\s+$', '', 'g'), '') AS flight_number_t,
        tail_number,
        origin,
        dest,
        origin_city,
        nullif(regexp_replace(dep_delay, '^\s+|\s+$', '', 'g'), '') AS dep_delay_t,
        nullif(regexp_replace(arr_delay, '^\s+|\s+$', '', 'g'), '') AS arr_delay_t,
        nullif(regexp_replace(distance, '^\s+|\s+$', '', 'g'), '') AS distance_t,
        nullif(regexp_replace(cancelled, '^\s+|\s+$', '', 'g'), '') AS cancelled_t,
        cancellation_code,
        nullif(regexp_replace(delay_codes, '^\s+|\s+$', '', 'g'), '') AS delay_codes_t,
        reported_at
    FROM flight_legs
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(flight_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(flight_date_t AS DATE) END AS flight_date_v,
        CASE WHEN regexp_full_match(flight_number_t, '[+-]?[0-9]+') AND try_cast(flight_number_t AS DECIMAL(38, 0)) BETWEEN 0 AND 65535
             THEN CAST(flight_number_t AS INTEGER) END AS flight_number_v,
        CASE WHEN regexp_full_match(dep_delay_t, '[+-]?[0-9]+') AND try_cast(dep_delay_t AS DECIMAL(38, 0)) BETWEEN -32768 AND 32767
             THEN CAST(dep_delay_t AS SMALLINT) END AS dep_delay_v,
        CASE WHEN regexp_full_match(arr_delay_t, '[+-]?[0-9]+') AND try_cast(arr_delay_t AS DECIMAL(38, 0)) BETWEEN -32768 AND 32767
             THEN CAST(arr_delay_t AS SMALLINT) END AS arr_delay_v,
        CASE WHEN regexp_full_match(distance_t, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN try_cast(distance_t AS DECIMAL(8, 2)) END AS distance_v,
        CASE WHEN regexp_full_match(cancelled_t, '[+-]?[0-9]+') AND try_cast(cancelled_t AS DECIMAL(38, 0)) BETWEEN 0 AND 255
             THEN CAST(cancelled_t AS SMALLINT) END AS cancelled_v,
        list_transform(
            regexp_extract_all(delay_codes_t, '''(?:[^''\\]|\\.)*''|NULL'),
            lambda x: CASE WHEN x = 'NULL' THEN NULL ELSE regexp_replace(x[2:-2], '\\(.)', '\1', 'g') END
        ) AS delay_codes_l
    FROM stripped
),
checked AS (
    SELECT
        *,
        CASE WHEN delay_codes_t IS NOT NULL
              AND '[' || array_to_string(list_transform(delay_codes_l,
                      lambda x: CASE WHEN x IS NULL THEN 'NULL' ELSE '''' || replace(replace(x, '\', '\\'), '''', '\''') || '''' END), ',') || ']'
                  = delay_codes_t
             THEN delay_codes_l END AS delay_codes_v
    FROM parsed
)
SELECT
    source_file,
    line_no,
    flight_date_v AS flight_date,
    carrier,
    flight_number_v AS flight_number,
    tail_number,
    CASE WHEN strlen(origin) <= 3 THEN origin END AS origin,
    CASE WHEN strlen(dest) <= 3 THEN dest END AS dest,
    origin_city,
    dep_delay_v AS dep_delay,
    arr_delay_v AS arr_delay,
    distance_v AS distance,
    cancelled_v AS cancelled,
    CASE WHEN strlen(cancellation_code) <= 1 THEN cancellation_code END AS cancellation_code,
    delay_codes_v AS delay_codes,
    reported_at,
    list_filter([
        CASE WHEN flight_date_t IS NOT NULL AND flight_date_v IS NULL THEN 'flight_date' END,
        CASE WHEN flight_number_t IS NOT NULL AND flight_number_v IS NULL THEN 'flight_number' END,
        CASE WHEN strlen(origin) > 3 THEN 'origin' END,
        CASE WHEN strlen(dest) > 3 THEN 'dest' END,
        CASE WHEN dep_delay_t IS NOT NULL AND dep_delay_v IS NULL THEN 'dep_delay' END,
        CASE WHEN arr_delay_t IS NOT NULL AND arr_delay_v IS NULL THEN 'arr_delay' END,
        CASE WHEN distance_t IS NOT NULL AND distance_v IS NULL THEN 'distance' END,
        CASE WHEN cancelled_t IS NOT NULL AND cancelled_v IS NULL THEN 'cancelled' END,
        CASE WHEN strlen(cancellation_code) > 1 THEN 'cancellation_code' END,
        CASE WHEN delay_codes_t IS NOT NULL AND delay_codes_v IS NULL THEN 'delay_codes' END
    ], lambda x: x IS NOT NULL) AS bad_columns
FROM checked
