"""Bulk loading of analytical tables on Spark.

A DataFrame is conformed to a target table (columns matched by name, values
cast through their text form, nulls and omitted columns filled), laid out as
partitioned and sorted Parquet parts away from the live table, published so
that a retry adds nothing twice, and attached through the Spark catalog.
CSV export and import, part archives, compaction and load audits sit
alongside.
"""

from stowage.spec import ColumnSpec, TableSpec, load_defaults, table_spec, target_schema

__all__ = ["ColumnSpec", "TableSpec", "load_defaults", "table_spec", "target_schema"]
