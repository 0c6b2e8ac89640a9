"""Target table descriptions.

A target is described by two small definition tables: one row per column
(name, position, store type text, default kind and expression) and one row
per table (engine, partition and sort expressions, version and sum columns,
expiry rule, row checks, storage volumes).  The store type text decides the
Spark type, the nullability and the CSV encoding class of a column.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Store type names and the Spark type each one is held in.  Unsigned types
# take the next wider signed type (UInt64 needs 20 decimal digits).
SCALAR_TYPES = [
    ("UInt64", "decimal[20.0]"),
    ("UInt32", "bigint"),
    ("UInt16", "int"),
    ("UInt8", "smallint"),
    ("Int64", "bigint"),
    ("Int32", "int"),
    ("Int16", "smallint"),
    ("Int8", "tinyint"),
    ("Float32", "float"),
    ("Float64", "double"),
    ("Bool", "boolean"),
    ("Boolean", "boolean"),
    ("Date32", "date"),
    ("Date", "date"),
    ("UUID", "string"),
    ("String", "string"),
]

# Inclusive value range of each integer store type.
INTEGER_RANGES = {
    "Int8": (-(2**7), 2**7 - 1),
    "Int16": (-(2**15), 2**15 - 1),
    "Int32": (-(2**31), 2**31 - 1),
    "Int64": (-(2**63), 2**63 - 1),
    "UInt8": (0, 2**8 - 1),
    "UInt16": (0, 2**16 - 1),
    "UInt32": (0, 2**32 - 1),
    "UInt64": (0, 2**64 - 1),
}

# Exact type texts of the CSV encoding classes; any other Array(...) is
# ARRAY_OTHER and everything else OTHER.
STRING_CLASS_TYPES = ["String", "Nullable(String)", "LowCardinality(String)"]
DECIMAL_CLASS_TYPES = ["Decimal", "Nullable(Decimal)"]
ARRAY_STRING_CLASS_TYPES = ["Array(String)", "Array(LowCardinality(String))"]


def spark_type_of(type_text: Column) -> Column:
    """Spark DDL type of a store type text, as a column expression.

    Parameterised base types are rewritten first, then the Nullable and
    LowCardinality wrappers are dropped and Array(...) becomes array<...>,
    innermost first.  A text that is not fully recognised gives null.
    """
    t = type_text
    t = F.regexp_replace(t, r"\bFixedString\(\s*\d+\s*\)", "string")
    t = F.regexp_replace(t, r"\bEnum(?:8|16)?\([^()]*\)", "string")
    t = F.regexp_replace(t, r"\bDecimal\(\s*(\d+)\s*,\s*(\d+)\s*\)", "decimal[$1.$2]")
    t = F.regexp_replace(t, r"\bDecimal\b(?!\[)", "decimal[10.0]")
    t = F.regexp_replace(t, r"\bDateTime64\([^()]*\)", "timestamp_ntz")
    t = F.regexp_replace(t, r"\bDateTime(?:\([^()]*\))?(?![0-9])", "timestamp_ntz")
    for name, spark_name in SCALAR_TYPES:
        t = F.regexp_replace(t, rf"\b{name}\b", spark_name)
    for _ in range(4):
        t = F.regexp_replace(t, r"\b(?:Nullable|LowCardinality)\(([^()]*)\)", "$1")
    for _ in range(4):
        t = F.regexp_replace(t, r"\bArray\(([^()]*)\)", "array<$1>")
    t = F.regexp_replace(t, r"decimal\[(\d+)\.(\d+)\]", "decimal($1,$2)")
    rest = F.regexp_replace(t, r"decimal\(\d+,\d+\)", "")
    return F.when(~rest.rlike(r"[A-Z()\[\]]"), t)


def is_nullable_type(type_text: Column) -> Column:
    return type_text.rlike(r"^Nullable\(.*\)$")


def encoding_class_of(type_text: Column) -> Column:
    return (
        F.when(type_text.isin(STRING_CLASS_TYPES), "STRING")
        .when(type_text.isin(DECIMAL_CLASS_TYPES), "DECIMAL")
        .when(type_text.isin(ARRAY_STRING_CLASS_TYPES), "ARRAY_STRING")
        .when(type_text.startswith("Array("), "ARRAY_OTHER")
        .otherwise("OTHER")
    )


def target_schema(target_columns: DataFrame) -> DataFrame:
    """One row per target column with its Spark type, nullability and encoding class."""
    t = F.col("column_type")
    return target_columns.select(
        "table_name",
        "position",
        "column_name",
        spark_type_of(t).alias("spark_type"),
        is_nullable_type(t).alias("nullable"),
        encoding_class_of(t).alias("encoding_class"),
    )


def _base_type(store_type: str) -> str:
    """Store type without Nullable / LowCardinality wrappers."""
    s = store_type.strip()
    changed = True
    while changed:
        changed = False
        for wrapper in ("Nullable(", "LowCardinality("):
            if s.startswith(wrapper) and s.endswith(")"):
                s = s[len(wrapper) : -1].strip()
                changed = True
    return s


@dataclass(frozen=True)
class ColumnSpec:
    """One target column."""

    name: str
    store_type: str
    data_type: T.DataType
    nullable: bool
    default_kind: str = ""
    default_expression: str | None = None
    encoding_class: str = "OTHER"

    @property
    def base_type(self) -> str:
        return _base_type(self.store_type)

    @property
    def element(self) -> "ColumnSpec":
        """Element column of an Array(...) column."""
        base = self.base_type
        if not base.startswith("Array(") or not isinstance(self.data_type, T.ArrayType):
            raise TypeError(f"column {self.name} is not an array")
        inner = base[len("Array(") : -1].strip()
        return ColumnSpec(
            name=self.name,
            store_type=inner,
            data_type=self.data_type.elementType,
            nullable=inner.startswith("Nullable("),
        )


@dataclass(frozen=True)
class TableSpec:
    """A target table: typed columns in position order plus its layout."""

    name: str
    columns: tuple[ColumnSpec, ...]
    engine: str = "MergeTree"
    partition_by: str | None = None
    order_by: tuple[str, ...] = ()
    version_column: str | None = None
    sum_columns: tuple[str, ...] = ()
    ttl: str | None = None
    checks: tuple[str, ...] = ()
    data_paths: tuple[str, ...] = ()
    create_sql: str | None = field(default=None, compare=False)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, c.nullable) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name!r}")

    def with_columns(self, extra) -> "TableSpec":
        """The same table with ``extra`` columns appended (for example, row provenance)."""
        return TableSpec(
            name=self.name,
            columns=self.columns + tuple(extra),
            engine=self.engine,
            partition_by=self.partition_by,
            order_by=self.order_by,
            version_column=self.version_column,
            sum_columns=self.sum_columns,
            ttl=self.ttl,
            checks=self.checks,
            data_paths=self.data_paths,
            create_sql=self.create_sql,
        )

    def laid_out_as(self, other: "TableSpec") -> "TableSpec":
        """These columns with the partition and sort expressions of ``other``."""
        return TableSpec(
            name=self.name,
            columns=self.columns,
            engine=other.engine,
            partition_by=other.partition_by,
            order_by=other.order_by,
            version_column=other.version_column,
            sum_columns=other.sum_columns,
            ttl=other.ttl,
            checks=other.checks,
            data_paths=other.data_paths,
        )

    def select(self, names) -> "TableSpec":
        """The same table restricted to the given columns, in target order."""
        keep = set(names)
        return TableSpec(
            name=self.name,
            columns=tuple(c for c in self.columns if c.name in keep),
            engine=self.engine,
            partition_by=self.partition_by,
            order_by=self.order_by,
            version_column=self.version_column,
            sum_columns=self.sum_columns,
            ttl=self.ttl,
            checks=self.checks,
            data_paths=self.data_paths,
            create_sql=self.create_sql,
        )


def table_spec(target_columns: DataFrame, target_tables: DataFrame | None, name: str) -> TableSpec:
    """Look up one target table in the definition tables.

    The column list is small (one row per target column), so it is fetched
    to the driver once per load, as the table's DDL would be.
    """
    t = F.col("column_type")
    columns_of = target_columns.where(F.col("table_name") == name).dropDuplicates(["column_name"]).select(
        "table_name",
        "position",
        "column_name",
        "column_type",
        "default_kind",
        "default_expression",
        spark_type_of(t).alias("spark_type"),
        is_nullable_type(t).alias("nullable"),
        encoding_class_of(t).alias("encoding_class"),
    )
    if target_tables is not None:
        layout_of = target_tables.where(F.col("table_name") == name).dropDuplicates(["table_name"]).select(
            "table_name",
            F.struct("engine", "partition_by", "order_by", "version_column", "sum_columns", "ttl", "checks", "data_paths", "create_sql").alias("layout"),
        )
        columns_of = columns_of.join(layout_of, "table_name", "left")
    else:
        columns_of = columns_of.withColumn("layout", F.lit(None))
    rows = sorted(columns_of.collect(), key=lambda r: r.position)
    if not rows:
        raise ValueError(f"target table {name!r} has no columns")
    columns = []
    for r in rows:
        if r.spark_type is None:
            raise TypeError(f"unsupported store type {r.column_type!r} for {name}.{r.column_name}")
        columns.append(
            ColumnSpec(
                name=r.column_name,
                store_type=r.column_type,
                data_type=T.DataType.fromDDL(r.spark_type),
                nullable=bool(r.nullable),
                default_kind=r.default_kind or "",
                default_expression=r.default_expression,
                encoding_class=r.encoding_class,
            )
        )
    layout = {}
    t = rows[0].layout
    if t is not None:
        layout = dict(
            engine=t.engine,
            partition_by=t.partition_by,
            order_by=tuple(t.order_by or ()),
            version_column=t.version_column,
            sum_columns=tuple(t.sum_columns or ()),
            ttl=t.ttl,
            checks=tuple(t.checks or ()),
            data_paths=tuple(t.data_paths or ()),
            create_sql=t.create_sql,
        )
    return TableSpec(name=name, columns=tuple(columns), **layout)


def load_defaults(defaults: DataFrame, config_name: str) -> dict[str, str]:
    """The configured null replacements of one load configuration, as text."""
    rows = defaults.where(F.col("config_name") == config_name).select("column_name", "default_value").distinct().collect()
    return {r.column_name: r.default_value for r in rows}


def definition_text(spec: TableSpec) -> str:
    """The whole definition of a target as text, for a live table to carry; ``definition_of`` reads it."""
    columns = [asdict(c) | {"data_type": c.data_type.simpleString()} for c in spec.columns]
    return json.dumps(asdict(spec) | {"columns": columns})


def definition_of(spark: SparkSession, table: str) -> TableSpec | None:
    """The definition that a live table carries: columns, store types, defaults and layout; None for any other table."""
    text = spark.catalog.getTable(table).description or ""
    if not text.startswith('{"name"'):
        return None
    found = {name: tuple(value) if isinstance(value, list) else value for name, value in json.loads(text).items()}
    columns = tuple(ColumnSpec(**c | {"data_type": T.DataType.fromDDL(c["data_type"])}) for c in found["columns"])
    return TableSpec(**found | {"columns": columns})
