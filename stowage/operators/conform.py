"""Conforming a DataFrame to a target table.

The value of a target column is decided by the first rule that applies:

======================  ==========  ==============================================
column in the input?    value       result
======================  ==========  ==============================================
yes                     not null    converted through its text form; an error if
                                    it does not convert
yes                     null        the load's configured default, if any
yes                     null        null if the column is nullable, else the
                                    type's zero; never the column's DDL default
no                      --          the column's default or materialized
                                    expression; load defaults do not apply
no                      --          null if nullable, else the type's zero
======================  ==========  ==============================================

All steps are column expressions over one ``select``, so Catalyst keeps them
in one codegen stage next to the scan and prunes unread columns.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark import SparkContext, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.convert import convert_value, strip_space, type_zero
from stowage.spec import ColumnSpec, TableSpec, definition_of

BAD_COLUMNS = "bad_columns"
RAW_VALUES = "_raw"


class UnknownColumnError(ValueError):
    """An input column that the target table does not have."""


def check_names(columns, spec: TableSpec) -> None:
    """Refuse input names unknown to the target; names match case-sensitively."""
    known = set(spec.column_names)
    unknown = [c for c in columns if c not in known]
    if unknown:
        hints = []
        lowered = {n.lower(): n for n in spec.column_names}
        for u in unknown:
            if u.lower() in lowered:
                hints.append(f"{u!r} (the target has {lowered[u.lower()]!r})")
            else:
                hints.append(repr(u))
        raise UnknownColumnError(f"columns unknown to {spec.name}: {', '.join(hints)}")
    dupes = {c for c in columns if list(columns).count(c) > 1}
    if dupes:
        raise UnknownColumnError(f"columns given twice: {sorted(dupes)}")


def project_by_name(df: DataFrame, spec: TableSpec, keep=()) -> DataFrame:
    """The input's target columns in target position order, values unchanged.

    Fails before any task runs when the input has a name the target does not
    know.  ``keep`` names extra columns (such as row identifiers) that are
    carried in front without being checked.
    """
    names = [c for c in df.columns if c not in keep]
    check_names(names, spec)
    ordered = [c for c in spec.column_names if c in set(names)]
    return df.select(*[F.col(f"`{k}`") for k in keep], *[F.col(f"`{c}`") for c in ordered])


def input_columns(df: DataFrame, spec: TableSpec, keep=()) -> list[ColumnSpec]:
    present = set(df.columns) - set(keep)
    return [c for c in spec.columns if c.name in present]


CONVERSIONS_PER_STAGE = 3


_EXPRESSIONS: dict = {}


def _memo(key, build):
    """Column expressions built once per Spark context and key.

    Conversion expressions are unresolved (they name columns, not a plan),
    so the ones for a target and a set of input types can serve every batch
    and every job of the session; building them costs thousands of calls to
    the JVM.
    """
    sc = SparkContext._active_spark_context
    full = (id(sc), sc.applicationId if sc is not None else None) + key
    if full not in _EXPRESSIONS:
        _EXPRESSIONS[full] = build()
    return _EXPRESSIONS[full]


def _staged_cast(projected: DataFrame, spec: TableSpec, keep=(), raw: bool = False) -> DataFrame:
    """Converted values and the unconvertible column names, computed in small stages.

    One projection holding every conversion compiles to a method too large
    for the JIT, so the work is cut into stages: text prepared once
    (stripped of white space for non-string targets), then a few columns
    converted per projection, then ``bad_columns``.  A value does not convert
    exactly when its prepared input is not null and the converted value is,
    so each stage flags the columns of the previous one; referring to those
    values twice keeps the optimizer from merging the stages back.
    """
    types = tuple((f.name, f.dataType) for f in projected.schema.fields)
    stages = _memo(("cast", spec, types, tuple(keep), raw), lambda: _cast_stages(dict(types), projected.columns, spec, keep, raw))
    step = projected
    for stage in stages:
        step = step.select(*stage)
    return step


def _cast_stages(types: dict, columns, spec: TableSpec, keep, raw: bool) -> list[list]:
    present = set(columns) - set(keep)
    cols = [c for c in spec.columns if c.name in present]
    kept = [F.col(f"`{k}`") for k in keep]
    originals = [F.col(f"`{c.name}`").alias(f"_raw_{i}") for i, c in enumerate(cols)] if raw else []
    prepared = []
    for i, c in enumerate(cols):
        col = F.col(f"`{c.name}`")
        if isinstance(types[c.name], T.StringType) and not isinstance(c.data_type, T.StringType):
            col = strip_space(col)
        prepared.append(col.alias(f"_in_{i}"))
    stages = [[*kept, *originals, *prepared]]

    def flag(i):
        return F.when(F.col(f"_in_{i}").isNotNull() & F.col(f"_v_{i}").isNull(), F.lit(cols[i].name)).alias(f"_bad_{i}")

    pending: list[int] = []
    groups = [list(range(i, min(i + CONVERSIONS_PER_STAGE, len(cols)))) for i in range(0, len(cols), CONVERSIONS_PER_STAGE)]
    for group in groups:
        converted = [
            convert_value(F.col(f"_in_{i}"), types[cols[i].name], cols[i], stripped=True)[0].alias(f"_v_{i}") for i in group
        ]
        stages.append(["*", *[flag(i) for i in pending], *converted])
        pending = group
    stages.append(["*", *[flag(i) for i in pending]])
    names = [F.col(f"_bad_{i}") for i in range(len(cols))]
    bad = F.filter(F.array(*names), lambda x: x.isNotNull()) if names else F.array().cast("array<string>")
    values = [F.col(f"_v_{i}").alias(c.name) for i, c in enumerate(cols)]
    if raw:
        values = [F.col(f"_raw_{i}").alias(c.name) for i, c in enumerate(cols)]
    stages.append([*kept, *values, bad.alias(BAD_COLUMNS)])
    return stages


def _cast_with_raw(df: DataFrame, spec: TableSpec, keep=()) -> DataFrame:
    """Converted values and ``bad_columns``, with the raw values of the rows that have any bad column."""
    projected = project_by_name(df, spec, keep)
    names = [c for c in projected.columns if c not in keep]
    raw = projected.select("*", F.struct(*[F.col(f"`{c}`") for c in names]).alias(RAW_VALUES))
    cast = _staged_cast(raw, spec, (*keep, RAW_VALUES))
    return cast.withColumn(RAW_VALUES, F.when(F.size(BAD_COLUMNS) > 0, F.col(RAW_VALUES)))


def cast_to_target(df: DataFrame, spec: TableSpec, keep=()) -> DataFrame:
    """Convert every target column of the input; list the ones that do not convert.

    Returns the ``keep`` columns, the converted input columns in target order
    (null where a value does not convert) and ``bad_columns``, the names of
    unconvertible columns in target position order (empty when all convert).
    """
    return _staged_cast(project_by_name(df, spec, keep), spec, keep)


def keep_where(df: DataFrame, condition: Column, otherwise: Column | None = None) -> DataFrame:
    """Rows of ``df`` for which ``condition`` holds, selected where they are computed.

    A plain filter on a converted column is pushed below the projection that
    converts, with the conversion copied into it, so the conversion would run
    twice (and before any exchange the plan has).  Emitting each row as a
    one-element array that is null when the condition fails keeps the
    selection above the projection: every value is converted once.
    ``otherwise``, if given, is evaluated for failing rows (for example
    ``raise_error``).
    """
    row = F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    chosen = F.when(condition, row)
    if otherwise is not None:
        chosen = chosen.otherwise(otherwise)
    return df.select(F.explode(chosen).alias("_row")).select("_row.*")


def converted_defaults(spec: TableSpec, defaults: dict[str, str] | None, columns) -> dict[str, Column]:
    """Load defaults as typed constants, for the given input columns only.

    Names that are not input columns, or that differ in case, are ignored.
    A default that does not convert to its column's type fails the load as
    soon as a row needs it.
    """
    if not defaults:
        return {}
    out = {}
    for n in spec.column_names:
        if n in set(columns) and n in defaults:
            c = spec.column(n)
            value, ok = convert_value(F.lit(defaults[n]), T.StringType(), c)
            out[n] = F.when(ok, value).otherwise(
                F.raise_error(F.lit(f"load default {defaults[n]!r} does not convert to {c.store_type} for {n}"))
            )
    return out


def fill_nulls(df: DataFrame, spec: TableSpec, defaults: dict[str, Column]) -> DataFrame:
    """Replace a null by the load default of its column, nullable or not.

    NaN, empty strings and null array elements stay as they are (unlike
    ``fillna``).
    """
    return df.select(
        *[
            (F.coalesce(F.col(f"`{n}`"), defaults[n]).alias(n) if n in defaults else F.col(f"`{n}`"))
            for n in df.columns
        ]
    )


def fill_type_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """A null left in a non-nullable target column becomes the type's zero."""
    present = set(df.columns)
    out = []
    for n in df.columns:
        if n in set(spec.column_names) and n in present and not spec.column(n).nullable:
            out.append(F.coalesce(F.col(f"`{n}`"), type_zero(spec.column(n))).alias(n))
        else:
            out.append(F.col(f"`{n}`"))
    return df.select(*out)


def fill_omitted_columns(df: DataFrame, spec: TableSpec, keep=()) -> DataFrame:
    """Add the target columns the input lacks, then order columns as the target.

    A column with a DEFAULT or MATERIALIZED expression gets it evaluated on
    the filled row, in declared order, so that an expression may use a column
    computed before it; any other column is null or its type's zero.
    """
    stages = _memo(("omitted", spec, tuple(df.columns), tuple(keep)), lambda: _omitted_stages(df.columns, spec, keep))
    for stage in stages:
        df = df.select(*stage)
    return df


def _omitted_stages(columns, spec: TableSpec, keep) -> list[list]:
    stages = []
    present = set(columns)
    pending: dict[str, Column] = {}
    for c in spec.columns:
        if c.name in present:
            continue
        if c.default_expression:
            if any(re.search(rf"\b{re.escape(p)}\b", c.default_expression) for p in pending):
                stages.append(["*", *[v.alias(k) for k, v in pending.items()]])
                present |= set(pending)
                pending = {}
            value = F.expr(c.default_expression).cast(c.data_type)
        else:
            value = F.lit(None).cast(c.data_type)
        if not c.nullable:
            value = F.coalesce(value, type_zero(c))
        pending[c.name] = value
    out = [F.col(f"`{k}`") for k in keep]
    for n in spec.column_names:
        out.append(pending[n].alias(n) if n in pending else F.col(f"`{n}`"))
    stages.append(out)
    return stages


class Conformed:
    """The result of conforming: rows to load, and (lazily) the rows that do not convert."""

    def __init__(self, rows: DataFrame, quarantine: Callable[[], DataFrame], stored: DataFrame | None = None):
        self.rows = rows
        self._quarantine = quarantine
        self._stored = stored

    @property
    def quarantine(self) -> DataFrame:
        return self._quarantine()

    def release(self) -> None:
        """Give up the converted rows that ``conform_once`` holds on the executors' disks."""
        if self._stored is not None:
            self._stored.unpersist()


def conform(
    df: DataFrame,
    spec: TableSpec,
    defaults: dict[str, str] | None = None,
    on_error: str = "drop",
    keep=(),
) -> Conformed:
    """Conform ``df`` to ``spec`` (project, cast, fill nulls, zeros and omitted columns).

    ``on_error`` decides what happens to a row with a value that does not
    convert: ``"drop"`` leaves it out of ``rows`` (it is in ``quarantine``,
    with its raw values and ``bad_columns``), ``"fail"`` fails the job on the
    first such row.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    cast = cast_to_target(df, spec, keep)
    in_cols = [c.name for c in input_columns(cast.drop(BAD_COLUMNS), spec, keep)]
    if on_error == "fail":
        message = F.concat(F.lit(f"values that do not convert to {spec.name}: "), F.array_join(BAD_COLUMNS, ", "))
        checked = keep_where(cast, F.size(BAD_COLUMNS) == 0, F.raise_error(message))
    else:
        checked = keep_where(cast, F.size(BAD_COLUMNS) == 0)
    return Conformed(_complete(checked, spec, defaults, in_cols, keep), lambda: quarantine_rows(df, spec, keep))


def conform_once(df: DataFrame, spec: TableSpec, defaults: dict[str, str] | None = None, keep=()) -> Conformed:
    """Conform ``df`` for a job that uses both results: every row is read and converted once.

    The converted rows are held on the executors' disks until ``release`` is
    called; what a lost executor held is computed again.
    """
    cast = _cast_with_raw(df, spec, keep).persist(StorageLevel.DISK_ONLY)
    in_cols = [c.name for c in input_columns(cast.drop(BAD_COLUMNS, RAW_VALUES), spec, keep)]
    good = cast.where(F.size(BAD_COLUMNS) == 0).drop(RAW_VALUES)
    bad = cast.where(F.size(BAD_COLUMNS) > 0).select(*[F.col(f"`{k}`") for k in keep], f"{RAW_VALUES}.*", BAD_COLUMNS)
    return Conformed(_complete(good, spec, defaults, in_cols, keep), lambda: bad, cast)


def _complete(cast: DataFrame, spec: TableSpec, defaults: dict[str, str] | None, in_cols: list[str], keep) -> DataFrame:
    """Converted rows with their nulls filled and the omitted columns added."""

    def fill():
        dflt = converted_defaults(spec, defaults, in_cols)
        out = [F.col(f"`{k}`") for k in keep]
        for n in in_cols:
            c = spec.column(n)
            value = F.col(f"`{n}`")
            if n in dflt:
                value = F.coalesce(value, dflt[n])
            if not c.nullable:
                value = F.coalesce(value, type_zero(c))
            out.append(value.alias(n))
        return out

    default_key = tuple(sorted((defaults or {}).items()))
    typed = cast.select(*_memo(("fill", spec, tuple(in_cols), default_key, tuple(keep)), fill))
    return fill_omitted_columns(typed, spec, keep)


def quarantine_rows(df: DataFrame, spec: TableSpec, keep=()) -> DataFrame:
    """Rows with at least one value that does not convert: raw values plus ``bad_columns``."""
    flagged = _staged_cast(project_by_name(df, spec, keep), spec, keep, raw=True)
    return keep_where(flagged, F.size(BAD_COLUMNS) > 0)


def conform_to_table(df: DataFrame, table: str, defaults: dict[str, str] | None = None, on_error: str = "drop") -> Conformed:
    """Conform ``df`` to a live catalog table, taking its columns and types from the catalog.

    A table made by ``create_live_table`` carries its own definition.  Of any
    other the catalog knows Spark types, not store types, so every column is
    treated as nullable with the plain conversion rules of its Spark type.
    """
    spark = df.sparkSession
    spec = definition_of(spark, table) or spec_from_schema(table, spark.table(table).schema)
    return conform(df, spec, defaults, on_error)


def conform_to_jdbc_table(
    df: DataFrame, url: str, table: str, properties: dict | None = None, defaults: dict[str, str] | None = None, on_error: str = "drop"
) -> Conformed:
    """Conform ``df`` to a table of a JDBC database, taking its columns and types from the database.

    Only the table's schema is read (Spark's JDBC source asks for no rows
    when just the schema is needed).
    """
    spark = df.sparkSession
    schema = spark.read.jdbc(url, table, properties=properties or {}).schema
    return conform(df, spec_from_schema(table, schema), defaults, on_error)


def spec_from_schema(name: str, schema: T.StructType) -> TableSpec:
    """A target described only by a Spark schema (for catalog and JDBC tables)."""
    columns = tuple(
        ColumnSpec(name=f.name, store_type=_store_type_of(f.dataType, f.nullable), data_type=f.dataType, nullable=f.nullable)
        for f in schema.fields
    )
    return TableSpec(name=name, columns=columns)


_STORE_NAMES = {
    T.ByteType: "Int8",
    T.ShortType: "Int16",
    T.IntegerType: "Int32",
    T.LongType: "Int64",
    T.FloatType: "Float32",
    T.DoubleType: "Float64",
    T.BooleanType: "Bool",
    T.DateType: "Date",
    T.StringType: "String",
    T.TimestampNTZType: "DateTime64(6)",
    T.TimestampType: "DateTime64(6)",
}


def _store_type_of(dt: T.DataType, nullable: bool) -> str:
    if isinstance(dt, T.DecimalType):
        s = f"Decimal({dt.precision}, {dt.scale})"
    elif isinstance(dt, T.ArrayType):
        s = f"Array({_store_type_of(dt.elementType, dt.containsNull)})"
    elif type(dt) in _STORE_NAMES:
        s = _STORE_NAMES[type(dt)]
    else:
        raise TypeError(f"no conversion to {dt.simpleString()}")
    return f"Nullable({s})" if nullable else s


def enforce_checks(df: DataFrame, checks, mode: str = "fail") -> DataFrame:
    """Apply a table's row conditions.

    In ``"fail"`` mode the returned rows carry a guard in their filter, so the
    job that writes them fails on the first row for which a condition is
    false (null counts as no violation).  In ``"drop"`` mode such rows are
    left out.
    """
    if not checks:
        return df
    violated = [F.coalesce(~F.expr(c), F.lit(False)) for c in checks]
    if mode == "drop":
        cond = None
        for v in violated:
            cond = v if cond is None else (cond | v)
        return df.where(~cond)
    guard = F.lit(True)
    for text, v in zip(checks, violated):
        guard = F.when(v, F.raise_error(F.lit(f"row breaks check: {text}"))).otherwise(guard)
    return df.where(guard)


def check_report(df: DataFrame, checks, id_column: str) -> DataFrame:
    """Violations per condition, with the smallest violating id, in one pass.

    One aggregate computes all conditions together (map-side partial
    aggregation, no shuffle of rows), then the single result row is unpivoted.
    """
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], "check_text string, violations bigint, first_leg_id bigint")
    aggs = []
    for i, c in enumerate(checks):
        v = F.coalesce(~F.expr(c), F.lit(False))
        aggs.append(F.count_if(v).alias(f"v{i}"))
        aggs.append(F.min(F.when(v, F.col(id_column))).alias(f"m{i}"))
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("check_text"), F.col(f"v{i}").alias("violations"), F.col(f"m{i}").alias("first_id"))
            for i, c in enumerate(checks)
        ]
    )
    return one.select(F.inline(entries))


def expire_rows(df: DataFrame, ttl_expression: str | None, as_of) -> DataFrame:
    """Keep rows whose expiry time is null or later than ``as_of``; equal means expired."""
    if not ttl_expression:
        return df
    expiry = F.expr(ttl_expression)
    clock = F.lit(str(as_of)).cast("timestamp_ntz")
    return df.where(expiry.isNull() | (expiry > clock))
