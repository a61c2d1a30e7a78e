"""Read catalog tables, which may use the ERP's native layout and numeric types.

The ERP stores each site list and code list in a separate table, and stores item and pack in one
product table shared by all companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
)

from lotledger.operators.joins import union_by_name
from lotledger.sources.schemas import (
    CODES,
    ENTERPRISE_PRODUCTS,
    PRODUCTS,
    SITES,
    SchemaError,
    SourceTable,
)

# Maps each unioned extract table to its ERP source tables and their SQL expressions, in column order.
UNION_SOURCES = {
    SITES: {
        "en_bill_tbl": ("en_bill_key", "'BILL'", "en_cust_key"),
        "en_ship_tbl": ("en_ship_key", "'SHIP'", "en_cust_key"),
    },
    CODES: {
        "en_sltyp_tbl": ("'SLTYP'", "en_sltyp_key", "en_sltyp_desc", "en_sltyp_glid"),
        "gl_appcd_tbl": ("'APPCD'", "gl_appcd_key", "gl_appcd_desc", "string(NULL)"),
        "gl_appdoc_tbl": (
            "gl_appcd_key",
            "gl_appdoc_key",
            "gl_appdoc_desc",
            "string(NULL)",
        ),
    },
}

MATERIAL_COLUMNS = ("en_item_key", "im_pack_key")

_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())


def read_table(spark: SparkSession, database: str, table: SourceTable) -> DataFrame:
    """Read an extract table from the database, or build it from the ERP's native tables."""
    qualified_name = f"{database}.{table.name}"
    if table in UNION_SOURCES and not spark.catalog.tableExists(qualified_name):
        return cast_to_declared_types(
            union_by_name(
                _project_union_source(
                    spark.table(f"{database}.{source_name}"), source_name, table
                )
                for source_name in UNION_SOURCES[table]
            ),
            table,
        )
    df = spark.table(qualified_name)
    if table is PRODUCTS and not set(MATERIAL_COLUMNS) <= set(df.columns):
        df = _with_materials(df.drop(*MATERIAL_COLUMNS), database)
    return cast_to_declared_types(df, table)


def cast_to_declared_types(df: DataFrame, table: SourceTable) -> DataFrame:
    """Cast integers and decimals of any width to the table's declared types.

    A cast that would change a value raises an error. A batch DataFrame is validated eagerly by
    scanning its narrowed columns; a stream fails in the micro-batch that contains the value.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    casts, cast_errors = {}, []
    for field in table.schema:
        type_pair = actual_types.get(field.name), field.dataType
        if type_pair[0] == type_pair[1] or not all(
            isinstance(dtype, (IntegralType, DecimalType)) for dtype in type_pair
        ):
            continue
        column = F.col(field.name)
        casts[field.name] = column.try_cast(field.dataType)
        if not _is_safe_cast(*type_pair):
            message = F.format_string(
                f"{table.name}: {field.name} %s does not fit {type_pair[1].simpleString()}",
                column,
            )
            cast_errors.append(F.when(~casts[field.name].eqNullSafe(column), message))
    if cast_errors:
        first_error = F.coalesce(*cast_errors)
        if df.isStreaming:
            df = df.filter(
                F.when(first_error.isNull(), True).otherwise(F.raise_error(first_error))
            )
        elif (
            error_row := df.filter(first_error.isNotNull()).select(first_error).first()
        ):
            raise SchemaError(error_row[0])
    return df.withColumns(casts)


def _is_safe_cast(actual_type: DataType, declared_type: DataType) -> bool:
    return (
        declared_type in _INTEGERS_BY_WIDTH
        and actual_type in _INTEGERS_BY_WIDTH[: _INTEGERS_BY_WIDTH.index(declared_type)]
    )


def _project_union_source(
    df: DataFrame, source_name: str, table: SourceTable
) -> DataFrame:
    exprs = UNION_SOURCES[table][source_name]
    if missing := [
        expr for expr in exprs if expr.isidentifier() and expr not in df.columns
    ]:
        raise SchemaError(
            f"{source_name}: {'; '.join(f'{column} is missing' for column in missing)}"
        )
    return df.selectExpr(*exprs).toDF(*table.columns)


def _with_materials(products_df: DataFrame, database: str) -> DataFrame:
    """Add item and pack from the enterprise product table, or nulls if that table does not exist."""
    spark = products_df.sparkSession
    if not spark.catalog.tableExists(f"{database}.{ENTERPRISE_PRODUCTS.name}"):
        return products_df.withColumns(
            {name: F.lit(None).cast("string") for name in MATERIAL_COLUMNS}
        )
    enterprise_df = read_table(spark, database, ENTERPRISE_PRODUCTS)
    ENTERPRISE_PRODUCTS.check(enterprise_df.schema)
    # Grouping by the join key lets the optimiser eliminate the join when these columns are unused.
    materials_df = enterprise_df.groupBy("en_prod_key").agg(
        *(F.max(name).alias(name) for name in MATERIAL_COLUMNS)
    )
    return products_df.join(
        materials_df, F.col("so_prod_key") == F.col("en_prod_key"), "left"
    )
