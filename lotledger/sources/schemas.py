"""Schemas and join keys of the ERP tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Document numbers are not unique across companies and branches, so document keys start with those two.
# Receivables tables call the branch in_brnch_key; sales tables call it so_brnch_key.
MEMO_KEY = ("gl_cmp_key", "in_brnch_key", "ar_dbcrm_key")
MEMO_DETAIL_KEY = (*MEMO_KEY, "ar_dbcrdtl_key")
MEMO_PRODUCT_KEY = (*MEMO_KEY, "product_key")
MEMO_ACCOUNT_KEY = (*MEMO_KEY, "gl_acct_key")
BRANCH_KEY = ("gl_cmp_key", "so_brnch_key")
RETURN_KEY = (*BRANCH_KEY, "so_rthdr_key")
RETURN_LINE_KEY = (*RETURN_KEY, "so_rtdtl_key")
ORDER_KEY = (*BRANCH_KEY, "so_hdr_key")
ORDER_LINE_KEY = (*ORDER_KEY, "so_dtl_key")
SETTLING_MEMO_KEY = (*BRANCH_KEY, "ar_dbcrm_key")
SETTLING_DETAIL_KEY = (*SETTLING_MEMO_KEY, "ar_dbcrdtl_key")
PRODUCT_KEY = ("gl_cmp_key", "so_prod_key")
BRANCH_PRODUCT_KEY = (*BRANCH_KEY, "so_prod_key")
LEDGER_LINE_KEY = ("gl_subpost_key", "gl_interface_seqno")

# A "code" is a string that the ERP compares ignoring case and trailing spaces.
_TYPES = {
    "id": LongType(),
    "int": IntegerType(),
    "code": StringType(),
    "text": StringType(),
    "money": DecimalType(14, 4),
    "quantity": DecimalType(12, 3),
    "rate": DecimalType(14, 6),
    "time": TimestampType(),
}


def reorder_key_for_sort(key: tuple[str, ...]) -> tuple[str, ...]:
    """Move company and branch to the end of a key. Spark sorts fastest with a high-cardinality first column."""
    return (*key[2:], *key[:2])


class SchemaError(ValueError):
    """A source table is missing a declared column, or has an incompatible type or value."""


@dataclass(frozen=True, eq=False)
class SourceTable:
    """An ERP table definition: its name, its key, and the logical type of each column."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, _TYPES[logical_type])
                for name, logical_type in self.columns.items()
            ]
        )

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or directory within an extract directory."""
        return f"{self.name}.parquet"

    @property
    def codes(self) -> list[str]:
        return [
            name
            for name, logical_type in self.columns.items()
            if logical_type == "code"
        ]

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaError` listing any missing columns and type mismatches. Extra columns are allowed."""
        actual_types = {field.name: field.dataType for field in actual_schema}
        errors = []
        for name, logical_type in self.columns.items():
            if name not in actual_types:
                errors.append(f"{name} is missing")
            elif actual_types[name] != _TYPES[logical_type]:
                errors.append(
                    f"{name} is {actual_types[name].simpleString()}, not {_TYPES[logical_type].simpleString()}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")


MEMO_HEADERS = SourceTable(
    "ar_dbcrmhdr_tbl",
    key=(*MEMO_KEY, "ar_dbcrm_type"),
    columns={
        "gl_cmp_key": "id",
        "in_brnch_key": "id",
        "ar_dbcrm_type": "code",
        "ar_dbcrm_key": "id",
        "tran_date_key": "time",
        "comp_date_key": "time",
        "ar_bill_key": "id",
        "ar_dbcrm_amt": "money",
        "ar_ship_key": "id",
    },
)

MEMO_DETAILS = SourceTable(
    "ar_dbcrm_tbl",
    key=(*MEMO_DETAIL_KEY, "ar_dbcrm_type"),
    columns={
        "gl_cmp_key": "id",
        "in_brnch_key": "id",
        "ar_dbcrm_type": "code",
        "ar_dbcrm_key": "id",
        "ar_dbcrdtl_key": "id",
        "so_prod_key": "id",
        "so_dtl_key": "id",
        "ar_dbcrm_afill": "quantity",
        "en_uom_afill": "code",
        "ar_dbcrm_skuqty": "quantity",
        "ar_dbcrm_skuuom": "code",
        "so_ship_date": "time",
        "ar_ship_key": "id",
    },
)

# Adjustments have no primary key; these columns reference the memo detail that they adjust.
ADJUSTMENTS = SourceTable(
    "ar_dcmadj_tbl",
    key=(*SETTLING_DETAIL_KEY, "ar_dbcrm_type"),
    columns={
        "gl_cmp_key": "id",
        "so_brnch_key": "id",
        "ar_dbcrm_type": "code",
        "ar_dbcrm_key": "id",
        "ar_dbcrdtl_key": "id",
        "ar_dcmadj_keytyp": "int",
        "ar_dcmadj_examtc": "money",
    },
)

RETURN_LINES = SourceTable(
    "so_rtdtl_tbl",
    key=RETURN_LINE_KEY,
    columns={
        "gl_cmp_key": "id",
        "so_brnch_key": "id",
        "so_rthdr_key": "id",
        "so_rtdtl_key": "id",
        "so_prod_key": "id",
        "ar_dbcrm_type": "code",
        "so_rtdtl_rmaqty": "quantity",
        "so_rtdtl_rmauom": "code",
        "so_resn_code": "code",
        "so_hdr_key": "id",
        "so_dtl_key": "id",
        "so_rtdtl_skuqty": "quantity",
        "so_rtdtl_skuuom": "code",
        "so_rtdtl_whstoretu": "id",
        "in_lot_key": "text",
        "so_dtl_sltyp": "code",
        "ar_dbcrm_key": "id",
        "so_rtdtl_crmoamt": "money",
        "so_rtdtl_rtfllqty": "quantity",
        "ar_dbcrdtl_key": "id",
        "en_uom_filluom": "code",
    },
)

RETURN_HEADERS = SourceTable(
    "so_rthdr_tbl",
    key=RETURN_KEY,
    columns={
        "gl_cmp_key": "id",
        "so_brnch_key": "id",
        "so_rthdr_key": "id",
        "so_rthdr_rtdt": "time",
        "en_cust_key": "id",
        "ar_bill_key": "id",
        "so_hdr_key": "id",
        "ar_ship_key": "id",
        "gl_crncy_key": "code",
    },
)

ACCOUNT_MASKS = SourceTable(
    "so_brprd_tbl",
    key=BRANCH_PRODUCT_KEY,
    columns={
        "gl_cmp_key": "id",
        "so_brnch_key": "id",
        "so_prod_key": "id",
        "so_brprd_sales": "code",
        "so_brprd_serv": "code",
    },
)

PRODUCTS = SourceTable(
    "so_prod_tbl",
    key=PRODUCT_KEY,
    columns={
        "gl_cmp_key": "id",
        "so_prod_key": "id",
        "so_prod_desc": "text",
        "so_prod_shipf": "int",
        "en_item_key": "code",
        "im_pack_key": "code",
    },
)

ORDER_HEADERS = SourceTable(
    "so_hdr_tbl",
    key=ORDER_KEY,
    columns={
        "so_hdr_key": "id",
        "gl_cmp_key": "id",
        "so_brnch_key": "id",
        "en_cust_key": "id",
    },
)

ORDER_LINES = SourceTable(
    "so_dtl_tbl",
    key=ORDER_LINE_KEY,
    columns={
        "so_hdr_key": "id",
        "so_dtl_key": "id",
        "gl_cmp_key": "id",
        "so_brnch_key": "id",
        "in_prod_uom": "code",
        "so_dtl_shpws": "id",
        "ar_ship_key": "id",
    },
)

LEDGER = SourceTable(
    "gl_interface_tbl",
    key=LEDGER_LINE_KEY,
    columns={
        "gl_subpost_key": "id",
        "gl_interface_seqno": "id",
        "gl_cmp_key": "id",
        "gl_interface_date": "time",
        "gl_interface_srce": "code",
        "gl_interface_docty": "code",
        "gl_interface_entid": "id",
        "gl_interface_ref2": "text",
        "gl_acct_key": "code",
        "gl_interface_crtdt": "time",
        "gl_interface_cramt": "money",
        "gl_interface_dbamt": "money",
        "gl_interface_docno": "id",
        "sa_user_key": "text",
        "gl_tran_key": "id",
        "gl_interface_desc": "text",
        "gl_interface_postf": "int",
        "gl_perod_seqno": "id",
        "so_prod_key": "id",
        "gl_intface_origent": "id",
        "gl_cmp_orig": "id",
        "gl_intface_origdoc": "id",
        "gl_interface_ref3": "id",
    },
)

SITES = SourceTable(
    "en_site_tbl",
    key=("en_site_key", "site_role"),
    columns={"en_site_key": "id", "site_role": "code", "en_cust_key": "id"},
)

CODES = SourceTable(
    "en_code_tbl",
    key=("code_list", "code_key"),
    columns={
        "code_list": "code",
        "code_key": "code",
        "code_desc": "text",
        "en_sltyp_glid": "code",
    },
)

# The tables that the reconciliation reads.
TABLES = (
    MEMO_HEADERS,
    MEMO_DETAILS,
    ADJUSTMENTS,
    RETURN_LINES,
    RETURN_HEADERS,
    ACCOUNT_MASKS,
    PRODUCTS,
    ORDER_HEADERS,
    ORDER_LINES,
    LEDGER,
    SITES,
    CODES,
)

# A second ledger extract, from other posting runs.
LEDGER_SUPPLEMENT = SourceTable(
    "gl_supplement_tbl", key=LEDGER_LINE_KEY, columns=LEDGER.columns
)

# Daily rates in currency units per US dollar. A quote with a higher key was entered later.
EXCHANGE_RATES = SourceTable(
    "gl_exrate_tbl",
    key=("gl_exrate_key",),
    columns={
        "gl_exrate_key": "id",
        "gl_crncy_key": "code",
        "gl_exrate_date": "time",
        "gl_exrate_rate": "rate",
    },
)

# Tables read only by specific audits and reports.
ADDITIONAL_TABLES = (LEDGER_SUPPLEMENT, EXCHANGE_RATES)

# In the ERP's native layout, item and pack are stored in one table shared by all companies.
ENTERPRISE_PRODUCTS = SourceTable(
    "en_prod_tbl",
    key=("en_prod_key",),
    columns={"en_prod_key": "id", "en_item_key": "code", "im_pack_key": "code"},
)
