"""Builders for small ERP test extracts. All customers, users and amounts are synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lotledger.sources import schemas as erp

REVENUE, RECEIVABLES = "4000-01", "1200-00"


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def write_table(path, table, rows):
    """Write a list of row dicts to Parquet; missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema=to_arrow_schema(table.schema)), path
    )


def write_extract(folder, tables):
    """Write every source table and return the folder. Those missing from ``tables`` are empty."""
    for table in (*erp.TABLES, *erp.ADDITIONAL_TABLES):
        write_table(Path(folder, table.file_name), table, tables.get(table, []))
    return str(folder)


class ExtractBuilder:
    """Builder for a hand-written, single-branch extract. Product 1 is shippable and posts to `REVENUE`."""

    def __init__(self):
        self.tables = defaultdict(list)
        self.add(erp.CODES, code_list="SLTYP", code_key="STD", en_sltyp_glid="01")
        self.add(erp.CODES, code_list="APPCD", code_key="AR", code_desc="Receivables")
        self.add(erp.CODES, code_list="AR", code_key="C", code_desc="Credit memo")
        self.product(1)

    def add(self, table, **values):
        """Add a row; amounts and quantities may be numbers or strings."""
        values = {
            "gl_cmp_key": 1,
            "in_brnch_key": 10,
            "so_brnch_key": 10,
            "ar_dbcrm_type": "C",
            **values,
        }
        row = {name: values.get(name) for name in table.columns}
        for name, kind in table.columns.items():
            if kind in ("money", "quantity", "rate") and row[name] is not None:
                row[name] = Decimal(row[name])
        self.tables[table].append(row)
        return row

    def product(self, product, ship_flag=1, goods="4000-@@", service="4500-@@"):
        self.add(erp.PRODUCTS, so_prod_key=product, so_prod_shipf=ship_flag)
        self.add(
            erp.ACCOUNT_MASKS,
            so_prod_key=product,
            so_brprd_sales=goods,
            so_brprd_serv=service,
        )

    def memo(self, memo_id, credits=(), spread=None, **header):
        """Add a memo with one detail, a return with the same ID, and one linked return line per credit."""
        self.add(erp.MEMO_HEADERS, ar_dbcrm_key=memo_id, **header)
        self.add(erp.RETURN_HEADERS, so_rthdr_key=memo_id)
        self.detail(memo_id, 1, spread=spread)
        for line_number, credit in enumerate(credits, 1):
            self.line(memo_id, line_number, credit)

    def detail(self, memo_id, detail_id, product=1, spread=None):
        self.add(
            erp.MEMO_DETAILS,
            ar_dbcrm_key=memo_id,
            ar_dbcrdtl_key=detail_id,
            so_prod_key=product,
        )
        if spread is not None:
            self.adjust(memo_id, spread, detail_id)

    def adjust(self, memo_id, spread, detail_id=1, kind=1):
        """Add an adjustment that increases a detail's credit by ``spread``."""
        detail_key = {"ar_dbcrm_key": memo_id, "ar_dbcrdtl_key": detail_id}
        self.add(
            erp.ADJUSTMENTS,
            **detail_key,
            ar_dcmadj_keytyp=kind,
            ar_dcmadj_examtc=-Decimal(spread),
        )

    def line(self, memo_id, line_number, credit, **values):
        defaults = {
            "so_rthdr_key": memo_id,
            "ar_dbcrdtl_key": 1,
            "so_prod_key": 1,
            "so_dtl_sltyp": "STD",
        }
        return self.add(
            erp.RETURN_LINES,
            ar_dbcrm_key=memo_id,
            so_rtdtl_key=line_number,
            so_rtdtl_crmoamt=credit,
            **defaults | values,
        )

    def post(self, memo_id, debit, account=REVENUE, place=1, **values):
        """Add a credit memo posting, using the memo ID as the default posting batch."""
        defaults = {
            "gl_subpost_key": memo_id,
            "gl_interface_seqno": place,
            "gl_interface_srce": "AR",
            "gl_interface_docty": "C",
            "gl_interface_entid": 10,
            "gl_interface_docno": memo_id,
        }
        return self.add(
            erp.LEDGER,
            gl_acct_key=account,
            gl_interface_dbamt=debit,
            **defaults | values,
        )

    def restock(self, return_id, line_number, debit, place=1, **values):
        """Add an inventory posting that references a return line."""
        defaults = {
            "gl_interface_srce": "IN",
            "gl_interface_docty": "S",
            "gl_cmp_orig": 1,
            "gl_intface_origent": 10,
        }
        origin = {"gl_intface_origdoc": return_id, "gl_interface_ref3": line_number}
        return self.post(
            return_id, debit, "1400-00", place, **defaults | origin | values
        )

    def write(self, folder):
        return write_extract(folder, self.tables)


_LARGE_ID = 2**40

# Value pools for the adversarial extract. Cardinality is low so that random rows produce join matches and ties.
_VALUE_POOLS = {
    "gl_cmp_key gl_cmp_orig": [1, 1, 1, 1, 1, 0],
    "in_brnch_key so_brnch_key gl_interface_entid gl_intface_origent": [
        10,
        10,
        10,
        10,
        _LARGE_ID,
    ],
    "ar_dbcrm_key gl_interface_docno": [-1, 0, *range(1, 16), _LARGE_ID],
    "ar_dbcrdtl_key so_dtl_key": [0, 1, 2],
    "so_rthdr_key gl_intface_origdoc": [-3, 0, 1, 2, 3, 4, 5, _LARGE_ID],
    "so_rtdtl_key gl_interface_ref3": range(40),
    "so_prod_key": [0, 1, 1, 2, 3, 4, _LARGE_ID],
    "so_hdr_key so_dtl_shpws so_rtdtl_whstoretu gl_perod_seqno": range(5),
    "ar_bill_key ar_ship_key en_site_key en_cust_key gl_tran_key": range(-1, 30),
    "gl_subpost_key": [-1_000_000_000, 0, 1, 1, 1, 2, 3, 4, _LARGE_ID],
    "gl_interface_seqno": [*range(-5, 300), _LARGE_ID],
    "ar_dbcrm_type": ["C", "C", "C", "c", "C ", "D", " C"],
    "gl_interface_srce": ["AR", "AR", "ar ", "IN", "in", "MF"],
    "gl_interface_docty": ["C", "C", "c ", "S", "s", "D"],
    "gl_acct_key": [
        "4-01",
        "4-01 ",
        "4-00",
        "5-00",
        "a1-01A1",
        "1200",
        "1400",
        "",
        "  ",
    ],
    "so_brprd_sales so_brprd_serv": [
        "4-@@",
        "4-@@ ",
        "4-@@",
        "5-00",
        "@@-01@@",
        "@@@",
        "",
    ],
    "so_dtl_sltyp": ["STD", "std ", "STD", "EXP", "CON", "OLD", ""],
    "so_resn_code": ["DAMG", "damg ", "LATE", "it's", "", " "],
    "in_lot_key": ["L1", "l1", "L1 ", "", " "],
    "int": [1, 1, 1, 0, 2],
    "code": ["EA", "ea ", "CS", "é", "", "  ", "X" * 45],
    "text": ["", " padded ", 'a "quoted"\nline', "払い戻し" * 1000],
    "money": [
        *map(
            Decimal,
            "0 0 5 5 -5 10 15 0.004 0.005 -0.005 1.005 33.3333 99.5 100 25000".split(),
        )
    ],
    "quantity": [*map(Decimal, "0 1 1 2.5 -1".split())],
    "gl_exrate_key": range(200),
    "rate": [*map(Decimal, "0 -1 0.5 1.005 1.333333 150".split())],
    "time": [
        timestamp + timedelta(microseconds=offset)
        for timestamp in (
            utc(2014, 12, 31, 23, 59, 59),
            *(utc(2016, month, 1) for month in (1, 3, 4, 5, 6, 7)),
        )
        for offset in (-1, 0, 1)
    ]
    + [utc(1969, 12, 31, 12)],
}

# Per table: the number of rows to sample, and whether to inject duplicates.
_SAMPLING_SPECS = {
    erp.MEMO_HEADERS: (150, False),
    erp.MEMO_DETAILS: (300, False),
    erp.ADJUSTMENTS: (300, True),
    erp.RETURN_LINES: (500, False),
    erp.RETURN_HEADERS: (40, True),
    erp.ACCOUNT_MASKS: (40, True),
    erp.PRODUCTS: (25, True),
    erp.ORDER_HEADERS: (12, False),
    erp.ORDER_LINES: (40, False),
    erp.LEDGER: (1500, True),
    erp.SITES: (40, False),
    erp.LEDGER_SUPPLEMENT: (600, True),
    erp.EXCHANGE_RATES: (60, False),
}

# Half of the ledger supplement rows post or reverse the same amount on a memo's receivables.
_REBOOKING = {
    "gl_interface_srce": "AR",
    "gl_interface_docty": "C",
    "gl_acct_key": "1200",
    "gl_interface_dbamt": None,
}


def generate_adversarial_tables(seed):
    """Generate random tables that satisfy only key constraints, with many nulls, zeros, duplicates and dirty codes."""
    rng = random.Random(seed)
    value_pools = {
        name: choices
        for names, choices in _VALUE_POOLS.items()
        for name in names.split()
    }
    value_pools["site_role"] = ["BILL", "bill ", "SHIP", "ship"]

    def generate_row(table):
        required = () if table is erp.ADJUSTMENTS else table.key
        return {
            name: (
                rng.choice(value_pools.get(name) or value_pools[kind])
                if name in required or rng.random() > 0.1
                else None
            )
            for name, kind in table.columns.items()
        }

    def get_normalised_key(table, row):
        return tuple(
            row[name].rstrip().upper() if name in table.codes else row[name]
            for name in table.key
        )

    def lowercase_and_pad_codes(table, row):
        return row | {
            name: f"{row[name].lower()} "
            for name in table.codes
            if row[name] is not None
        }

    tables = {}
    for table, (num_rows, inject_duplicates) in _SAMPLING_SPECS.items():
        rows = [generate_row(table) for _ in range(num_rows)]
        if table is erp.LEDGER_SUPPLEMENT:
            for row in rows[::2]:
                row.update(
                    _REBOOKING, gl_interface_cramt=Decimal(rng.choice([5, 5, -5]))
                )
        if table is not erp.ADJUSTMENTS:
            rows = list({get_normalised_key(table, row): row for row in rows}.values())
        if inject_duplicates:
            rows += [
                lowercase_and_pad_codes(table, row)
                for row in rng.choices(rows, k=num_rows // 6)
            ]
        rng.shuffle(rows)
        tables[table] = rows
    tables[erp.CODES] = [
        dict(zip(erp.CODES.columns, row, strict=True))
        for row in [
            ("SLTYP", "STD", "Standard", "01"),
            ("sltyp ", "exp", None, "a1 "),
            ("SLTYP", "CON", "Consignment", None),
            ("APPCD", "ar", "Receivables", None),
            ("APPCD", "IN", None, None),
            ("AR", "c ", "Credit memo", "99"),
            ("MF", "S", "Scrap", None),
        ]
    ]
    return tables
