-- Raw legs conformed to legs_by_month with the monthly_drop load defaults:
-- convertible rows only, nulls filled, omitted columns computed (DuckDB dialect).
SELECT
    coalesce(flight_date, DATE '1970-01-01') AS flight_date,
    coalesce(carrier, '') AS carrier,
    coalesce(flight_number, 0) AS flight_number,
    coalesce(tail_number, 'UNKNOWN') AS tail_number,
    coalesce(origin, '') AS origin,
    coalesce(dest, '') AS dest,
    coalesce(origin_city, 'none, given') AS origin_city,
    coalesce(dep_delay, 0)::SMALLINT AS dep_delay,
    arr_delay,
    coalesce(distance, 1.00)::DECIMAL(8, 2) AS distance,
    coalesce(cancelled, 0)::SMALLINT AS cancelled,
    cancellation_code,
    coalesce(delay_codes, ['NONE']) AS delay_codes,
    reported_at,
    year(coalesce(flight_date, DATE '1970-01-01'))::INTEGER AS flight_year,
    coalesce(origin, '') || '-' || coalesce(dest, '') AS route,
    'bulk' AS load_note
FROM cast_legs
WHERE len(bad_columns) = 0
