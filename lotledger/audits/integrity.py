"""Audits of the primary and foreign keys that the reconciliation relies on.

All keys are normalized to a common struct type, so each audit reads a table once and covers all tables
in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import zero_if_null, total
from lotledger.operators.joins import union_by_name
from lotledger.sources import schemas as tables
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import TABLES, SourceTable


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a child table to the full primary key of a parent table.

    ``via`` maps parent key columns to SQL expressions over the child; the others are matched by name.
    """

    name: str
    child: SourceTable
    parent: SourceTable
    via: Mapping[str, str] = field(default_factory=dict)

    @property
    def pointer(self) -> list[str]:
        return [self.via.get(column, column) for column in self.parent.key]


FOREIGN_KEYS = (
    ForeignKey("detail_header", tables.MEMO_DETAILS, tables.MEMO_HEADERS),
    ForeignKey("detail_product", tables.MEMO_DETAILS, tables.PRODUCTS),
    ForeignKey(
        "detail_masks",
        tables.MEMO_DETAILS,
        tables.ACCOUNT_MASKS,
        {"so_brnch_key": "in_brnch_key"},
    ),
    ForeignKey(
        "adjustment_detail",
        tables.ADJUSTMENTS,
        tables.MEMO_DETAILS,
        {"in_brnch_key": "so_brnch_key"},
    ),
    ForeignKey("line_return", tables.RETURN_LINES, tables.RETURN_HEADERS),
    ForeignKey(
        "line_detail",
        tables.RETURN_LINES,
        tables.MEMO_DETAILS,
        {"in_brnch_key": "so_brnch_key"},
    ),
    ForeignKey("line_order", tables.RETURN_LINES, tables.ORDER_LINES),
    ForeignKey(
        "line_sales_type",
        tables.RETURN_LINES,
        tables.CODES,
        {"code_list": "'SLTYP'", "code_key": "so_dtl_sltyp"},
    ),
    ForeignKey(
        "return_bill",
        tables.RETURN_HEADERS,
        tables.SITES,
        {"en_site_key": "ar_bill_key", "site_role": "'BILL'"},
    ),
    ForeignKey("order_header", tables.ORDER_LINES, tables.ORDER_HEADERS),
    ForeignKey(
        "order_ship",
        tables.ORDER_LINES,
        tables.SITES,
        {"en_site_key": "ar_ship_key", "site_role": "'SHIP'"},
    ),
    ForeignKey(
        "ledger_source",
        tables.LEDGER,
        tables.CODES,
        {"code_list": "'APPCD'", "code_key": "gl_interface_srce"},
    ),
    ForeignKey(
        "ledger_document_type",
        tables.LEDGER,
        tables.CODES,
        {"code_list": "gl_interface_srce", "code_key": "gl_interface_docty"},
    ),
)


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each source table's primary key for duplicates, nulls and the default value 0."""
    erp = open_extract(spark, source)
    erp.open(*TABLES)
    keys = union_by_name(
        erp[table].selectExpr(
            f"'{table.name}' AS source_table",
            f"{_key_struct_sql(table, table.key)} AS key",
        )
        for table in TABLES
    )
    key_counts = keys.groupBy("source_table", "key").agg(F.count("*").alias("rows"))
    row_count = F.col("rows")
    return (
        _add_placeholder_rows(
            key_counts, "source_table", (table.name for table in TABLES)
        )
        .groupBy("source_table")
        .agg(
            total(row_count, "long").alias("source_rows"),
            F.count(row_count).alias("distinct_keys"),
            F.count_if(row_count > 1).alias("repeated_keys"),
            zero_if_null(F.max(row_count)).alias("max_rows_per_key"),
            total(F.when(F.col("key.has_null"), row_count), "long").alias(
                "null_key_rows"
            ),
            total(F.when(F.array_contains("key.ids", 0), row_count), "long").alias(
                "zero_key_rows"
            ),
        )
    )


def source_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the child rows with a null key column or no matching parent."""
    erp = open_extract(spark, source)
    erp.open(*TABLES)
    keys = union_by_name(
        erp[table].selectExpr(f"inline(array({', '.join(_foreign_key_exprs(table))}))")
        for table in TABLES
    )
    key_counts = keys.groupBy("link", "key").agg(
        F.count_if(~F.col("is_parent")).alias("rows"),
        F.max("is_parent").alias("has_parent"),
    )
    row_count = F.col("rows")
    has_null = F.col("key.has_null")
    is_orphan = ~has_null & ~F.col("has_parent")
    return (
        _add_placeholder_rows(key_counts, "link", (fk.name for fk in FOREIGN_KEYS))
        .groupBy("link")
        .agg(
            total(row_count, "long").alias("child_rows"),
            total(F.when(has_null, row_count), "long").alias("null_rows"),
            total(F.when(is_orphan, row_count), "long").alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _foreign_key_exprs(table: SourceTable) -> list[str]:
    """Build a SQL struct expression for each foreign key in which the table is the child or the parent."""
    fk_sides = [(fk, fk.pointer, False) for fk in FOREIGN_KEYS if fk.child is table]
    fk_sides += [(fk, table.key, True) for fk in FOREIGN_KEYS if fk.parent is table]
    return [
        f"struct('{fk.name}' AS link, {_key_struct_sql(fk.parent, key_exprs)} AS key, {is_parent} AS is_parent)"
        for fk, key_exprs, is_parent in fk_sides
    ]


def _key_struct_sql(table: SourceTable, key_exprs: Sequence[str]) -> str:
    """Build SQL that packs a table's key expressions into a struct whose type is the same for all tables."""
    column_exprs = list(zip(table.key, key_exprs, strict=True))
    ids = ", ".join(expr for column, expr in column_exprs if column not in table.codes)
    codes = ", ".join(expr for column, expr in column_exprs if column in table.codes)
    has_null = " OR ".join(f"{expr} IS NULL" for expr in key_exprs)
    return (
        f"struct(array({ids})::array<bigint> AS ids, array({codes})::array<string> AS codes, "
        f"{has_null} AS has_null)"
    )


def _add_placeholder_rows(
    df: DataFrame, column: str, names: Iterable[str]
) -> DataFrame:
    """Add an otherwise null row per name, so that names without data are reported too."""
    placeholders = df.sparkSession.tvf.explode(F.lit(list(names))).toDF(column)
    return union_by_name([df, placeholders])
