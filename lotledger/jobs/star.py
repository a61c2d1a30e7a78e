"""Load the transactions into a star schema with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import UNSPECIFIC
from lotledger.functions.money import zero_if_null
from lotledger.jobs.incremental import FULL_LOAD, Load
from lotledger.operators.groups import with_row_number
from lotledger.operators.joins import size_aware_lookup_join, union_by_name
from lotledger.operators.sieve import split_join_candidates
from lotledger.plans.ledger import ENTRY_AMOUNT, ENTRY_ID, ENTRY_KEY
from lotledger.plans.matching import DEFAULT_RULES, Rules
from lotledger.plans.transactions import Reconciler
from lotledger.session import run_concurrently
from lotledger.sources import scratch
from lotledger.sources.batches import AppendTable, UpsertTable
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import LEDGER
from lotledger.sources.target import Target

FACT_TABLE = "fact_return_transaction"
UNKNOWN_KEY = 0

BEFORE_2016 = Load(end=datetime(2016, 1, 1, tzinfo=timezone.utc))


@dataclass(frozen=True)
class Dimension:
    """A ``key``/``member`` table shared by all companies. ``roles`` maps fact foreign keys to source columns."""

    name: str
    member_type: str
    roles: Mapping[str, str]

    def table(self, target: Target) -> AppendTable:
        return AppendTable(target, f"dim_{self.name}")

    def member(self, column: str) -> Column:
        """Convert a transaction column to a dimension member, mapping the unknown placeholder to null."""
        return F.nullif(
            column, F.lit(UNSPECIFIC if self.member_type == "string" else 0)
        )


DIMENSIONS = (
    Dimension("account", "string", {"account_sk": "gl_acct_key"}),
    Dimension("reason", "string", {"reason_sk": "so_resn_code"}),
    Dimension("sales_type", "string", {"sales_type_sk": "sales_type_code"}),
    Dimension("product", "bigint", {"product_sk": "product_key"}),
    Dimension(
        "customer",
        "bigint",
        {
            "billing_customer_sk": "billing_customer_code",
            "ordering_customer_sk": "ordering_customer_id",
            "receiving_customer_sk": "receiving_customer_id",
        },
    ),
    Dimension(
        "warehouse",
        "bigint",
        {
            "shipping_warehouse_sk": "so_dtl_shpws",
            "receiving_warehouse_sk": "so_rtdtl_whstoretu",
        },
    ),
)


def transactions_star_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    loads: Sequence[Load] = (BEFORE_2016, FULL_LOAD),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run `load_star` for each load window in order and return `described_facts`.

    A ledger line yields the same transactions in every load, so it is reconciled once even if windows overlap.
    """
    erp = open_extract(spark, source)
    star_target = Target(spark, target)
    in_any_window = reduce(
        or_, (load.covers(F.col("gl_interface_crtdt")) for load in loads), F.lit(False)
    )
    with scratch.scope(spark):
        reconciled = Reconciler.of(erp, rules).transactions(
            erp[LEDGER].filter(in_any_window)
        )
        transactions = scratch.materialize(
            reconciled, "transactions", **scratch.ZSTD_OPTIONS
        )
        for load in loads:
            load_star(
                star_target,
                transactions.filter(load.covers(F.col("source_entry_datetime"))),
            )
    return described_facts(star_target)


def load_star(target: Target, transactions: DataFrame) -> None:
    """Append new members to the dimensions, then upsert the facts by ledger line.

    Rows are deduplicated by natural id, keeping the lowest ``gl_row_count``. Members are written
    before the facts that reference them, so a load is idempotent and safe to retry after any failure.
    ``transactions`` is read more than once, so it should be materialized.
    """
    facts = _deduplicate_by_natural_id(transactions)
    new_members = scratch.materialize(_find_new_members(target, facts), "members")

    def append_members(dimension: Dimension) -> DataFrame:
        table = dimension.table(target)
        new_rows = new_members.filter(F.col("dimension") == dimension.name)
        table.append(
            new_rows.select("key", F.col("member").cast(dimension.member_type))
        )
        return table.read()

    dimension_dfs = run_concurrently(
        target.spark, (partial(append_members, dimension) for dimension in DIMENSIONS)
    )
    for dimension, members in zip(DIMENSIONS, dimension_dfs, strict=True):
        member_count = members.count()
        for key, column in dimension.roles.items():
            facts = size_aware_lookup_join(
                facts, members.toDF(key, column), column, member_count
            )
            facts = facts.fillna({key: UNKNOWN_KEY}).drop(column)
    fact_table(target).merge(facts)


def fact_table(target: Target) -> UpsertTable:
    """Return the fact table, which holds transactions with surrogate keys in place of dimension values."""
    return UpsertTable(target, FACT_TABLE, ENTRY_KEY)


def described_facts(target: Target) -> DataFrame:
    """Return each fact's id, type, signed amount (negative for credits), surrogate keys and dimension members."""
    amount = F.col(ENTRY_AMOUNT)
    is_credit = F.col("accounting_transaction_amount_type_name") == "credit"
    facts = (
        fact_table(target)
        .read()
        .withColumn("signed_amount", F.when(is_credit, -amount).otherwise(amount))
    )
    columns = [ENTRY_ID, "type", "signed_amount"]
    for dimension in DIMENSIONS:
        members = dimension.table(target).read()
        member_count = members.count()
        for key, column in dimension.roles.items():
            facts = size_aware_lookup_join(
                facts, members.toDF(key, column), key, member_count
            )
            columns += [key, column]
    return facts.select(*columns)


def _deduplicate_by_natural_id(transactions: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``gl_row_count`` per natural id. Most ids are unique; their rows skip the shuffle."""
    hashed = transactions.withColumn("_id_hash", F.xxhash64(ENTRY_ID))
    duplicate_hashes = scratch.materialize(
        hashed.groupBy("_id_hash").count().filter("count > 1"), "repeated-ids"
    )
    candidate_rows, unique_rows = split_join_candidates(
        hashed, duplicate_hashes, ["_id_hash"]
    )
    first_row = F.min_by(F.struct(*transactions.columns), zero_if_null("gl_row_count"))
    deduplicated = (
        candidate_rows.groupBy(ENTRY_ID).agg(first_row.alias("fact")).select("fact.*")
    )
    return unique_rows.drop("_id_hash").unionByName(
        scratch.materialize(deduplicated, "facts", **scratch.ZSTD_OPTIONS)
    )


def _find_new_members(target: Target, facts: DataFrame) -> DataFrame:
    """Return ``dimension``, ``member`` (as a string) and ``key`` for members not yet loaded, including unknown members."""
    member_structs = (
        F.struct(
            F.lit(dimension.name).alias("dimension"),
            dimension.member(column).cast("string").alias("member"),
        )
        for dimension in DIMENSIONS
        for column in dimension.roles.values()
    )
    unknown_members = target.spark.tvf.explode(
        F.lit([dimension.name for dimension in DIMENSIONS])
    ).toDF("dimension")
    member_dfs = [
        facts.select(F.inline(F.array(*member_structs))),
        unknown_members.withColumn("key", F.lit(None).cast("long")),
    ]
    for dimension in DIMENSIONS:
        if (table := dimension.table(target)).last_batch() >= 0:
            member_dfs.append(
                table.read().selectExpr(
                    f"'{dimension.name}' AS dimension",
                    "string(member) AS member",
                    "key",
                )
            )
    members = scratch.materialize(
        union_by_name(member_dfs)
        .groupBy("dimension", "member")
        .agg(F.max("key").alias("key")),
        "members",
    )

    # Safe to broadcast: there is only one row per dimension.
    max_keys = F.broadcast(
        members.groupBy("dimension").agg(zero_if_null(F.max("key")).alias("last_key"))
    )
    new_members = members.filter("key IS NULL")
    numbered = with_row_number(
        new_members.filter("member IS NOT NULL"), ["dimension"], ["member"], "place"
    )
    keyed_members = numbered.join(max_keys, "dimension").selectExpr(
        "dimension", "member", "last_key + place AS key"
    )
    return keyed_members.unionByName(
        new_members.filter("member IS NULL").fillna({"key": UNKNOWN_KEY})
    )
