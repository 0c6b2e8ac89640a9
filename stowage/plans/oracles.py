"""DuckDB statements of what the conforming and reporting jobs return.

They restate the conversion rules independently of the Spark expressions,
over the same tables registered as views, and are used to test the jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


CAST_LEGS = _sql("cast_legs")
CONFORMED_LEGS = f"WITH cast_legs AS ({CAST_LEGS}) {_sql('conformed_legs')}"


def over_conformed(select: str) -> str:
    """A statement over the conformed legs (as ``conformed``)."""
    return f"WITH cast_legs AS ({CAST_LEGS}), conformed AS ({_sql('conformed_legs')}) SELECT * FROM ({select})"


QUARANTINED_LEGS = f"SELECT source_file, line_no, bad_columns FROM ({CAST_LEGS}) WHERE len(bad_columns) > 0"

MONTHLY_TOTALS = over_conformed(
    """
    SELECT strftime(flight_date, '%Y%m') AS partition_id,
           count(*)::BIGINT AS row_count,
           sum(distance)::DECIMAL(18, 2) AS distance_total,
           sum(arr_delay)::BIGINT AS arr_delay_total,
           count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled_count
    FROM conformed GROUP BY 1
    """
)

PARTITION_ROWS = over_conformed(
    """
    SELECT strftime(flight_date, '%Y%m') AS partition_id, count(*)::BIGINT AS row_count,
           count(DISTINCT carrier)::BIGINT AS carrier_count
    FROM conformed GROUP BY 1
    """
)

HOT_PARTITION_CARRIERS = over_conformed(
    """
    WITH per AS (
        SELECT strftime(flight_date, '%Y%m') AS partition_id, carrier, count(*) AS n FROM conformed GROUP BY 1, 2
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY n DESC, carrier) AS r,
               sum(n) OVER (PARTITION BY partition_id) AS total
        FROM per
    )
    SELECT partition_id, carrier AS top_carrier, n::BIGINT AS top_rows, total::BIGINT AS row_count,
           (n / total)::DOUBLE AS top_share
    FROM ranked WHERE r = 1
    """
)

LATE_ROWS_BY_PARTITION = over_conformed(
    """
    SELECT strftime(flight_date, '%Y%m') AS partition_id, count(*)::BIGINT AS row_count,
           count(*) FILTER (WHERE reported_at - flight_date::TIMESTAMP > INTERVAL 7 DAYS)::BIGINT AS late_rows,
           max(floor(epoch_us(reported_at - flight_date::TIMESTAMP) / 86400000000))
               FILTER (WHERE reported_at - flight_date::TIMESTAMP > INTERVAL 7 DAYS)::BIGINT AS max_late_days
    FROM conformed GROUP BY 1
    """
)

LATEST_LEG_REPORTS = f"""
    WITH cast_legs AS ({CAST_LEGS}),
    filled AS (
        SELECT source_file, line_no, coalesce(flight_date, DATE '1970-01-01') AS flight_date, coalesce(carrier, '') AS carrier,
               coalesce(flight_number, 0) AS flight_number, coalesce(origin, '') AS origin, arr_delay, reported_at
        FROM cast_legs WHERE len(bad_columns) = 0
    )
    SELECT flight_date, carrier, flight_number, origin, source_file, line_no, arr_delay, reported_at
    FROM filled
    QUALIFY row_number() OVER (PARTITION BY flight_date, carrier, flight_number, origin
                               ORDER BY reported_at DESC, source_file DESC, line_no DESC) = 1
"""

CONVERTIBLE = f"WITH cast_legs AS ({CAST_LEGS}) SELECT * FROM cast_legs WHERE len(bad_columns) = 0"

FILL_NULLS = f"""
    SELECT source_file, line_no, coalesce(tail_number, 'UNKNOWN') AS tail_number,
           coalesce(origin_city, 'none, given') AS origin_city, coalesce(dep_delay, 0)::SMALLINT AS dep_delay,
           coalesce(distance, 1.00)::DECIMAL(8, 2) AS distance, coalesce(delay_codes, ['NONE']) AS delay_codes
    FROM ({CONVERTIBLE})
"""

FILL_TYPE_DEFAULTS = f"""
    SELECT source_file, line_no, coalesce(flight_date, DATE '1970-01-01') AS flight_date, coalesce(carrier, '') AS carrier,
           coalesce(flight_number, 0) AS flight_number, coalesce(origin, '') AS origin, coalesce(dest, '') AS dest,
           coalesce(cancelled, 0)::SMALLINT AS cancelled
    FROM ({CONVERTIBLE})
"""

FILL_OMITTED_COLUMNS = f"""
    SELECT source_file, line_no, year(coalesce(flight_date, DATE '1970-01-01'))::INTEGER AS flight_year,
           coalesce(origin, '') || '-' || coalesce(dest, '') AS route, 'bulk' AS load_note
    FROM ({CONVERTIBLE})
"""

COLUMN_NULL_PROFILE = f"""
    WITH c AS ({CONVERTIBLE}),
    counts AS (
        SELECT unnest([
            {{'column_name': 'flight_date', 'n': count(*) FILTER (WHERE flight_date IS NULL), 'how': 'zero'}},
            {{'column_name': 'carrier', 'n': count(*) FILTER (WHERE carrier IS NULL), 'how': 'zero'}},
            {{'column_name': 'flight_number', 'n': count(*) FILTER (WHERE flight_number IS NULL), 'how': 'zero'}},
            {{'column_name': 'tail_number', 'n': count(*) FILTER (WHERE tail_number IS NULL), 'how': 'default'}},
            {{'column_name': 'origin', 'n': count(*) FILTER (WHERE origin IS NULL), 'how': 'zero'}},
            {{'column_name': 'dest', 'n': count(*) FILTER (WHERE dest IS NULL), 'how': 'zero'}},
            {{'column_name': 'origin_city', 'n': count(*) FILTER (WHERE origin_city IS NULL), 'how': 'default'}},
            {{'column_name': 'dep_delay', 'n': count(*) FILTER (WHERE dep_delay IS NULL), 'how': 'default'}},
            {{'column_name': 'arr_delay', 'n': count(*) FILTER (WHERE arr_delay IS NULL), 'how': 'null'}},
            {{'column_name': 'distance', 'n': count(*) FILTER (WHERE distance IS NULL), 'how': 'default'}},
            {{'column_name': 'cancelled', 'n': count(*) FILTER (WHERE cancelled IS NULL), 'how': 'zero'}},
            {{'column_name': 'cancellation_code', 'n': count(*) FILTER (WHERE cancellation_code IS NULL), 'how': 'null'}},
            {{'column_name': 'delay_codes', 'n': count(*) FILTER (WHERE delay_codes IS NULL), 'how': 'default'}},
            {{'column_name': 'reported_at', 'n': count(*) FILTER (WHERE reported_at IS NULL), 'how': 'zero'}}
        ], recursive := true)
        FROM c
    )
    SELECT column_name, n::BIGINT AS null_inputs,
           (CASE WHEN how = 'default' THEN n ELSE 0 END)::BIGINT AS by_load_default,
           (CASE WHEN how = 'zero' THEN n ELSE 0 END)::BIGINT AS by_type_zero,
           (CASE WHEN how = 'null' THEN n ELSE 0 END)::BIGINT AS left_null
    FROM counts
"""

DECODE_DELAY_CODES = f"""
    WITH legs AS (SELECT source_file, line_no, delay_codes AS t FROM flight_legs),
    parsed AS (
        SELECT *, list_transform(
            regexp_extract_all(t, '''(?:[^''\\\\]|\\\\.)*''|NULL'),
            lambda x: CASE WHEN x = 'NULL' THEN NULL ELSE regexp_replace(x[2:-2], '\\\\(.)', '\\1', 'g') END) AS l
        FROM legs
    ),
    checked AS (
        SELECT *, t IS NOT NULL AND '[' || array_to_string(list_transform(l,
                lambda x: CASE WHEN x IS NULL THEN 'NULL' ELSE '''' || replace(replace(x, '\\', '\\\\'), '''', '\\''') || '''' END), ',') || ']' = t AS good
        FROM parsed
    )
    SELECT source_file, line_no, CASE WHEN good THEN l END AS codes, (t IS NULL OR good) AS ok FROM checked
"""

STAGED_PARTS = """
    WITH listing AS (SELECT DISTINCT path, length FROM staged_files),
    located AS (
        SELECT path, length, regexp_extract(path, '^/staging/build/flights/([^/]+)/[^/]+$', 1) AS table_name,
               regexp_extract(path, '([^/]*)$', 1) AS name
        FROM listing
    ),
    split AS (
        SELECT *, instr(name, '__') AS pos FROM located WHERE table_name <> ''
    ),
    named AS (
        SELECT path, length, table_name, substr(name, 1, pos - 1) AS prefix, substr(name, pos + 2) AS rest FROM split WHERE pos > 1
    ),
    parted AS (
        SELECT *, substr(rest, 1, length(rest) - 4) AS part_name FROM named WHERE rest LIKE '%.zip' AND length(rest) > 4
    )
    SELECT path, length, table_name, prefix, part_name, split_part(part_name, '_', 1) AS partition_id
    FROM parted
    WHERE part_name <> 'detached'
"""

PART_MANIFEST = f"""
    SELECT table_name, partition_id, count(*)::BIGINT AS parts, count(DISTINCT prefix)::BIGINT AS attempts,
           sum(length)::BIGINT AS total_bytes, max(length)::BIGINT AS max_bytes
    FROM ({STAGED_PARTS}) GROUP BY 1, 2
"""

OVERSIZE_PARTS = f"SELECT path, table_name, part_name, length FROM ({STAGED_PARTS}) WHERE length >= 2147483647"

ORPHAN_STAGED_FILES = """
    SELECT path, CASE WHEN path LIKE '%/tmp/%' THEN 'in_flight' WHEN path LIKE '%.crc' THEN 'checksum' ELSE 'copying' END AS reason, length
    FROM (SELECT DISTINCT path, length, modification_time FROM staged_files)
    WHERE (path LIKE '%/tmp/%' OR path LIKE '%.crc' OR path LIKE '%._COPYING_')
      AND modification_time < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1 DAY
"""

RETRY_DUPLICATE_PARTS = f"""
    SELECT table_name, part_name, count(DISTINCT prefix)::BIGINT AS attempts, list_sort(list(DISTINCT prefix)) AS prefixes,
           sum(length)::BIGINT AS total_bytes
    FROM ({STAGED_PARTS}) GROUP BY 1, 2 HAVING count(DISTINCT prefix) > 1
"""

COMPACTION_CANDIDATES = f"""
    SELECT table_name, partition_id, count(*)::BIGINT AS parts, sum(length)::BIGINT AS total_bytes,
           count(*) FILTER (WHERE length < 134217728)::BIGINT AS small_parts
    FROM ({STAGED_PARTS}) GROUP BY 1, 2 HAVING count(*) >= 2
"""

PLACED_PARTS = f"""
    SELECT p.path, p.table_name, p.part_name, p.length,
           t.data_paths[(('0x' || substr(md5(p.part_name), 1, 8))::BIGINT % len(t.data_paths)) + 1] AS volume
    FROM ({STAGED_PARTS}) p JOIN target_tables t USING (table_name)
"""

PLACE_PARTS_ON_VOLUMES = f"SELECT path, table_name, part_name, volume FROM ({PLACED_PARTS})"

VOLUME_BALANCE = f"""
    SELECT table_name, volume, count(*)::BIGINT AS parts, sum(length)::BIGINT AS total_bytes FROM ({PLACED_PARTS}) GROUP BY 1, 2
"""

MERGE_REPLACING = """
    SELECT flight_date, carrier, flight_number, origin, leg_id, arr_delay, reported_at
    FROM flight_facts
    QUALIFY row_number() OVER (PARTITION BY flight_date, carrier, flight_number, origin ORDER BY reported_at DESC, leg_id DESC) = 1
"""

MERGE_SUMMING = """
    SELECT flight_date, carrier, origin, count(*)::BIGINT AS flights, sum(coalesce(arr_delay, 0))::BIGINT AS arr_delay,
           sum(CASE WHEN cancelled THEN 1 ELSE 0 END)::BIGINT AS cancelled
    FROM flight_facts GROUP BY 1, 2, 3
"""

ENFORCE_CHECKS = """
    SELECT 'dep_delay IS NULL OR dep_delay BETWEEN -120 AND 1800' AS check_text,
           count(*) FILTER (WHERE NOT coalesce(dep_delay IS NULL OR dep_delay BETWEEN -120 AND 1800, true))::BIGINT AS violations,
           min(leg_id) FILTER (WHERE NOT coalesce(dep_delay IS NULL OR dep_delay BETWEEN -120 AND 1800, true)) AS first_leg_id
    FROM flight_facts
    UNION ALL
    SELECT 'arr_delay IS NULL OR arr_delay BETWEEN -120 AND 1800',
           count(*) FILTER (WHERE NOT coalesce(arr_delay IS NULL OR arr_delay BETWEEN -120 AND 1800, true))::BIGINT,
           min(leg_id) FILTER (WHERE NOT coalesce(arr_delay IS NULL OR arr_delay BETWEEN -120 AND 1800, true))
    FROM flight_facts
"""

EXPIRE_ROWS = """
    SELECT leg_id, reported_at FROM flight_facts
    WHERE reported_at + INTERVAL 30 DAYS IS NULL OR reported_at + INTERVAL 30 DAYS > TIMESTAMP '2024-06-30 00:00:00'
"""

ENCODE_STRING = """
    SELECT leg_id, '"' || replace(origin_city, '"', '""') || '"' AS field, '"' || replace(tail_number, '"', '""') || '"' AS tail_field
    FROM flight_facts
"""

ENCODE_DECIMAL = "SELECT leg_id, CAST(distance AS VARCHAR) AS field FROM flight_facts"

ENCODE_SCALAR = """
    SELECT leg_id, CAST(flight_number AS VARCHAR) AS flight_number_field, CAST(arr_delay AS VARCHAR) AS arr_delay_field,
           CASE WHEN cancelled THEN 'true' WHEN NOT cancelled THEN 'false' END AS cancelled_field,
           strftime(flight_date, '%Y-%m-%d') AS flight_date_field,
           CASE WHEN microsecond(reported_at) % 1000000 = 0 THEN strftime(reported_at, '%Y-%m-%d %H:%M:%S')
                ELSE strftime(reported_at, '%Y-%m-%d %H:%M:%S.%f') END AS reported_at_field
    FROM flight_facts
"""

ENCODE_STRING_ARRAY = """
    SELECT leg_id, CASE WHEN delay_codes IS NOT NULL THEN
        '"' || replace('[' || array_to_string(list_transform(delay_codes, lambda x: CASE WHEN x IS NULL THEN 'NULL'
            ELSE '''' || replace(replace(x, '\\', '\\\\'), '''', '\\''') || '''' END), ',') || ']', '"', '""') || '"' END AS field
    FROM flight_facts
"""

ENCODE_ARRAY = """
    SELECT leg_id,
        CASE WHEN leg_minutes IS NOT NULL THEN '"[' || array_to_string(list_transform(leg_minutes,
            lambda x: coalesce(CAST(x AS VARCHAR), 'NULL')), ',') || ']"' END AS leg_minutes_field,
        CASE WHEN gate_holds IS NOT NULL THEN '"[' || array_to_string(list_transform(gate_holds,
            lambda g: CASE WHEN g IS NULL THEN 'NULL' ELSE '[' || array_to_string(list_transform(g,
                lambda x: coalesce(CAST(x AS VARCHAR), 'NULL')), ',') || ']' END), ',') || ']"' END AS gate_holds_field
    FROM flight_facts
"""

EXPORT_LEGS_CSV = f"""
    WITH e AS (
        SELECT f.leg_id, s.field AS city, s.tail_field, d.field AS distance_f, sc.flight_number_field, sc.arr_delay_field,
               sc.cancelled_field, sc.flight_date_field, sc.reported_at_field, a.field AS codes_f, r.leg_minutes_field, r.gate_holds_field,
               f.load_id, f.carrier, f.origin, f.dest, f.dep_delay
        FROM flight_facts f
        JOIN ({ENCODE_STRING}) s USING (leg_id) JOIN ({ENCODE_DECIMAL}) d USING (leg_id) JOIN ({ENCODE_SCALAR}) sc USING (leg_id)
        JOIN ({ENCODE_STRING_ARRAY}) a USING (leg_id) JOIN ({ENCODE_ARRAY}) r USING (leg_id)
    )
    SELECT leg_id, concat_ws(',', CAST(leg_id AS VARCHAR), coalesce('"' || replace(load_id, '"', '""') || '"', ''),
        coalesce(flight_date_field, ''), coalesce('"' || replace(carrier, '"', '""') || '"', ''), coalesce(flight_number_field, ''),
        coalesce(tail_field, ''), coalesce('"' || replace(origin, '"', '""') || '"', ''), coalesce('"' || replace(dest, '"', '""') || '"', ''),
        coalesce(city, ''), coalesce(CAST(dep_delay AS VARCHAR), ''), coalesce(arr_delay_field, ''), coalesce(distance_f, ''),
        coalesce(cancelled_field, ''), coalesce(codes_f, ''), coalesce(leg_minutes_field, ''), coalesce(gate_holds_field, ''),
        coalesce(reported_at_field, '')) AS record
    FROM e
"""

IMPORT_TYPED_CSV = "SELECT * FROM flight_facts"

LOAD_TYPED_LEGS = """
    SELECT leg_id, flight_date, carrier, flight_number, tail_number, origin, dest, origin_city,
           dep_delay::SMALLINT AS dep_delay, arr_delay::SMALLINT AS arr_delay, coalesce(distance, 0)::DECIMAL(8, 2) AS distance,
           (CASE WHEN cancelled THEN 1 ELSE 0 END)::SMALLINT AS cancelled, NULL::VARCHAR AS cancellation_code,
           coalesce(delay_codes, []::VARCHAR[]) AS delay_codes, reported_at, year(flight_date)::INTEGER AS flight_year,
           origin || '-' || dest AS route, 'bulk' AS load_note
    FROM flight_facts
"""

MONTHLY_PARTS = over_conformed("SELECT strftime(flight_date, '%Y%m') AS partition_id, * FROM conformed")

MONTHLY_COUNTS = over_conformed("SELECT strftime(flight_date, '%Y%m') AS partition_id, count(*)::BIGINT AS row_count FROM conformed GROUP BY 1")

TWICE_MONTHLY_COUNTS = over_conformed(
    "SELECT strftime(flight_date, '%Y%m') AS partition_id, (2 * count(*))::BIGINT AS row_count FROM conformed GROUP BY 1"
)

SORTED_MONTHLY_PARTS = over_conformed(
    "SELECT strftime(flight_date, '%Y%m') AS partition_id, count(*)::BIGINT AS row_count, true AS sorted FROM conformed GROUP BY 1"
)

VERIFY_LOAD_COUNTS = over_conformed(
    """
    SELECT strftime(flight_date, '%Y%m') AS partition_id, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS target_rows,
           true AS matched
    FROM conformed GROUP BY 1
    """
)

CONFORMED_COLUMNS = [
    "flight_date", "carrier", "flight_number", "tail_number", "origin", "dest", "origin_city", "dep_delay", "arr_delay",
    "distance", "cancelled", "cancellation_code", "delay_codes", "reported_at", "flight_year", "route", "load_note",
]

DAILY_TOTALS_FROM_DROPS = f"""
    WITH cast_legs AS ({CAST_LEGS}),
    good AS (
        SELECT * FROM cast_legs
        WHERE list_filter(bad_columns, lambda x: x IN ('flight_date', 'carrier', 'origin', 'arr_delay', 'cancelled')) = []
    )
    SELECT coalesce(flight_date, DATE '1970-01-01') AS flight_date, coalesce(carrier, '') AS carrier, coalesce(origin, '') AS origin,
           count(*)::BIGINT AS flights, sum(coalesce(arr_delay, 0))::BIGINT AS arr_delay, sum(coalesce(cancelled, 0))::BIGINT AS cancelled
    FROM good GROUP BY 1, 2, 3
"""

RECENT_LEGS = f"""
    WITH cast_legs AS ({CAST_LEGS}),
    good AS (
        SELECT * FROM cast_legs
        WHERE list_filter(bad_columns, lambda x: x IN ('carrier', 'flight_number', 'flight_date', 'dep_delay', 'arr_delay', 'reported_at')) = []
    )
    SELECT coalesce(carrier, '') AS carrier, coalesce(flight_number, 0) AS flight_number,
           coalesce(flight_date, DATE '1970-01-01') AS flight_date, coalesce(dep_delay, 0)::SMALLINT AS dep_delay, arr_delay,
           reported_at, CAST(reported_at AS DATE) AS ingest_day
    FROM good
    WHERE reported_at + INTERVAL 30 DAYS > TIMESTAMP '2024-06-30 00:00:00'
"""

LOAD_NEW_DROP_FILES = f"""
    WITH lines AS (
        SELECT source_file, line_no, count(*) AS copies FROM flight_legs GROUP BY 1, 2
    ),
    cast_legs AS (SELECT DISTINCT source_file, line_no, len(bad_columns) = 0 AS good FROM ({CAST_LEGS}))
    SELECT source_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE good)::BIGINT AS loaded,
           count(*) FILTER (WHERE NOT good)::BIGINT AS quarantined, max(copies)::BIGINT AS deliveries
    FROM lines JOIN cast_legs USING (source_file, line_no) GROUP BY 1
"""

RAW_TEXT_COLUMNS = [
    "flight_date", "carrier", "tail_number", "flight_number", "origin", "origin_city", "dest", "dest_city", "crs_dep_time",
    "dep_time", "dep_delay", "arr_delay", "cancelled", "cancellation_code", "distance", "delay_codes",
]

# The drops as read back from CSV: an empty field and an empty quoted string both read as null.
DROPS_AS_READ = (
    "flight_legs AS (SELECT source_file, line_no, "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in RAW_TEXT_COLUMNS)
    + ", reported_at FROM read_parquet_view_flight_legs)"
)

LOADED_DROPS = (
    f"WITH read_parquet_view_flight_legs AS (SELECT * FROM flight_legs), {DROPS_AS_READ}, "
    f"cast_legs AS ({CAST_LEGS}), conformed AS ({_sql('conformed_legs')}) "
    "SELECT strftime(flight_date, '%Y%m') AS partition_id, * FROM conformed"
)

HEADER_CHECK = """
    WITH input AS (SELECT column_name AS n FROM (DESCRIBE flight_legs)),
    tc AS (SELECT DISTINCT table_name, column_name, default_expression FROM target_columns),
    tables AS (SELECT DISTINCT table_name FROM tc),
    input_rows AS (
        SELECT t.table_name, i.n AS column_name,
               CASE WHEN EXISTS (SELECT 1 FROM tc WHERE tc.table_name = t.table_name AND tc.column_name = i.n) THEN 'matched'
                    WHEN EXISTS (SELECT 1 FROM tc WHERE tc.table_name = t.table_name AND lower(tc.column_name) = lower(i.n))
                        THEN 'case_mismatch'
                    ELSE 'unknown' END AS status
        FROM tables t CROSS JOIN input i
    ),
    target_rows AS (
        SELECT table_name, column_name,
               CASE WHEN default_expression IS NOT NULL THEN 'omitted_default' ELSE 'omitted' END AS status
        FROM tc WHERE column_name NOT IN (SELECT n FROM input)
    )
    SELECT * FROM input_rows UNION ALL SELECT * FROM target_rows
"""


def _quoted(column: str) -> str:
    return f"""coalesce('"' || replace({column}, '"', '""') || '"', '')"""


EXPORT_CONFORMED_CSV = over_conformed(
    "SELECT concat_ws(',', "
    + ", ".join(
        [
            "strftime(flight_date, '%Y-%m-%d')",
            _quoted("carrier"),
            "CAST(flight_number AS VARCHAR)",
            _quoted("tail_number"),
            _quoted("origin"),
            _quoted("dest"),
            _quoted("origin_city"),
            "coalesce(CAST(dep_delay AS VARCHAR), '')",
            "coalesce(CAST(arr_delay AS VARCHAR), '')",
            "CAST(distance AS VARCHAR)",
            "CAST(cancelled AS VARCHAR)",
            _quoted("cancellation_code"),
            _quoted(
                "'[' || array_to_string(list_transform(delay_codes, lambda x: CASE WHEN x IS NULL THEN 'NULL' "
                "ELSE '''' || replace(replace(x, '\\', '\\\\'), '''', '\\''') || '''' END), ',') || ']'"
            ),
            "CASE WHEN microsecond(reported_at) % 1000000 = 0 THEN strftime(reported_at, '%Y-%m-%d %H:%M:%S') "
            "ELSE strftime(reported_at, '%Y-%m-%d %H:%M:%S.%f') END",
            "CAST(flight_year AS VARCHAR)",
            _quoted("route"),
            _quoted("load_note"),
        ]
    )
    + ") AS record FROM conformed"
)

TARGET_SCHEMA_LOOKUP = """
    WITH c AS (SELECT DISTINCT table_name, position, column_name, column_type FROM target_columns),
    inner_type AS (
        SELECT *, regexp_replace(regexp_replace(column_type, '^Nullable\\((.*)\\)$', '\\1'), '^LowCardinality\\((.*)\\)$', '\\1') AS t
        FROM c
    ),
    mapped AS (
        SELECT *,
            CASE
                WHEN t IN ('String', 'UUID') OR t LIKE 'FixedString(%' OR t LIKE 'Enum%' OR t = 'LowCardinality(String)' THEN 'string'
                WHEN t = 'Int8' THEN 'tinyint' WHEN t = 'Int16' THEN 'smallint' WHEN t = 'Int32' THEN 'int' WHEN t = 'Int64' THEN 'bigint'
                WHEN t = 'UInt8' THEN 'smallint' WHEN t = 'UInt16' THEN 'int' WHEN t = 'UInt32' THEN 'bigint'
                WHEN t = 'UInt64' THEN 'decimal(20,0)'
                WHEN t = 'Float32' THEN 'float' WHEN t = 'Float64' THEN 'double'
                WHEN regexp_full_match(t, 'Decimal\\(\\s*[0-9]+\\s*,\\s*[0-9]+\\s*\\)')
                    THEN 'decimal(' || regexp_extract(t, '([0-9]+)\\s*,', 1) || ',' || regexp_extract(t, ',\\s*([0-9]+)', 1) || ')'
                WHEN t = 'Date' THEN 'date'
                WHEN t = 'DateTime' OR t LIKE 'DateTime64(%' THEN 'timestamp_ntz'
                WHEN t IN ('Array(String)', 'Array(LowCardinality(String))') THEN 'array<string>'
                WHEN t = 'Array(Int32)' THEN 'array<int>'
            END AS spark_type
        FROM inner_type
    )
    SELECT table_name, position, column_name, spark_type, column_type LIKE 'Nullable(%' AS nullable,
        CASE WHEN column_type IN ('String', 'Nullable(String)', 'LowCardinality(String)') THEN 'STRING'
             WHEN column_type IN ('Decimal', 'Nullable(Decimal)') THEN 'DECIMAL'
             WHEN column_type IN ('Array(String)', 'Array(LowCardinality(String))') THEN 'ARRAY_STRING'
             WHEN column_type LIKE 'Array(%' THEN 'ARRAY_OTHER'
             ELSE 'OTHER' END AS encoding_class
    FROM mapped
"""

PROJECT_BY_NAME = """
    SELECT flight_date, carrier, flight_number, tail_number, origin, dest, origin_city, dep_delay, arr_delay, distance,
           cancelled, cancellation_code, delay_codes, reported_at
    FROM flight_legs
"""

READ_DROP_CSV = (
    "SELECT source_file, "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in RAW_TEXT_COLUMNS)
    + ", strftime(reported_at, '%Y-%m-%d %H:%M:%S') AS reported_at FROM flight_legs"
)

FIRST_HALF_FILES_COUNTS = f"""
    WITH cast_legs AS ({CAST_LEGS}),
    names AS (SELECT DISTINCT source_file FROM flight_legs),
    ranked AS (SELECT source_file, row_number() OVER (ORDER BY source_file) AS rn, count(*) OVER () AS n FROM names),
    first_half AS (SELECT source_file FROM ranked WHERE rn <= n // 2)
    SELECT strftime(coalesce(flight_date, DATE '1970-01-01'), '%Y%m') AS partition_id, count(*)::BIGINT AS row_count
    FROM cast_legs JOIN first_half USING (source_file)
    WHERE len(bad_columns) = 0
    GROUP BY 1
"""

FACT_LOAD_HISTORY = """
    SELECT load_id, count(DISTINCT strftime(flight_date, '%Y%m'))::BIGINT AS partitions, count(*)::BIGINT AS rows,
           min(strftime(flight_date, '%Y%m')) AS first_partition, max(strftime(flight_date, '%Y%m')) AS last_partition,
           true AS complete
    FROM flight_facts GROUP BY 1
"""

COMPACTED_FACTS = """
    SELECT strftime(flight_date, '%Y%m') AS partition_id, count(*)::BIGINT AS row_count, 1::BIGINT AS file_count, true AS sorted
    FROM flight_facts GROUP BY 1
"""


def _one_target(name: str, columns: list[str], merged: str, partitions: str) -> str:
    """The report on one target that has no checks: its convertible rows, and how many remain once merged."""
    listed = ", ".join(f"'{c}'" for c in columns)
    return f"""
    SELECT '{name}' AS table_name, 'loaded' AS status, count(*) FILTER (WHERE NOT good)::BIGINT AS quarantined_rows,
           count(*) FILTER (WHERE good)::BIGINT AS loaded_rows,
           coalesce(sum(arr_delay) FILTER (WHERE good), 0)::BIGINT AS arr_delay_total,
           {merged}::BIGINT AS merged_rows, {partitions}::BIGINT AS partitions
    FROM (SELECT *, list_filter(bad_columns, lambda x: x IN ({listed})) = [] AS good FROM filled)
    """


# What a load of the raw legs into every target reports.
LOAD_EVERY_TARGET = f"""
    WITH cast_legs AS ({CAST_LEGS}),
    filled AS (
        SELECT bad_columns, coalesce(flight_date, DATE '1970-01-01') AS flight_date, coalesce(carrier, '') AS carrier,
               coalesce(flight_number, 0) AS flight_number, coalesce(origin, '') AS origin, arr_delay,
               coalesce(dep_delay, 0) AS dep_delay, reported_at
        FROM cast_legs
    ),
    recent AS (
        SELECT *, list_filter(bad_columns, lambda x: x IN
                   ('carrier', 'flight_number', 'flight_date', 'dep_delay', 'arr_delay', 'reported_at')) = [] AS good,
               dep_delay NOT BETWEEN -120 AND 1800 OR coalesce(arr_delay NOT BETWEEN -120 AND 1800, false) AS broken,
               reported_at + INTERVAL 30 DAYS > TIMESTAMP '2024-06-30 00:00:00' AS lasting
        FROM filled
    ),
    refusal AS (SELECT coalesce(bool_or(good AND broken), false) AS refused FROM recent)
    {_one_target("legs_by_month", CONFORMED_COLUMNS, "count(*) FILTER (WHERE good)",
                 "count(DISTINCT strftime(flight_date, '%Y%m')) FILTER (WHERE good)")}
    UNION ALL {_one_target("legs_latest", CONFORMED_COLUMNS,
                           "count(DISTINCT (flight_date, carrier, flight_number, origin)) FILTER (WHERE good)",
                           "count(DISTINCT strftime(flight_date, '%Y%m')) FILTER (WHERE good)")}
    UNION ALL {_one_target("legs_daily_totals", ["flight_date", "carrier", "origin", "arr_delay", "cancelled"],
                           "count(DISTINCT (flight_date, carrier, origin)) FILTER (WHERE good)",
                           "count(DISTINCT strftime(flight_date, '%Y%m')) FILTER (WHERE good)")}
    UNION ALL
    SELECT 'legs_recent', if(any_value(refused), 'refused', 'loaded'), count(*) FILTER (WHERE NOT good)::BIGINT,
           if(any_value(refused), 0, count(*) FILTER (WHERE good))::BIGINT,
           if(any_value(refused), 0, coalesce(sum(arr_delay) FILTER (WHERE good), 0))::BIGINT,
           if(any_value(refused), 0, count(*) FILTER (WHERE good AND lasting))::BIGINT,
           if(any_value(refused) OR count(*) FILTER (WHERE good AND lasting) = 0, 0, 1)::BIGINT
    FROM recent, refusal
"""

LOAD_BY_TABLE_NAME = """
    SELECT t.table_name, CASE WHEN t.partition_by IS NULL THEN 'all' ELSE strftime(f.flight_date, '%Y%m') END AS partition_id,
           count(*)::BIGINT AS row_count, t.order_by AS sort_key, true AS sorted
    FROM flight_facts f, target_tables t
    WHERE t.ttl IS NULL OR f.reported_at + INTERVAL 30 DAYS > TIMESTAMP '2024-06-30 00:00:00'
    GROUP BY ALL
"""
