"""Tests for the star schema: fact completeness, stable surrogate keys and idempotent loads."""

from collections import Counter
from pathlib import Path

from lotledger import jobs
from lotledger.definitions import sql_definition
from lotledger.jobs.star import DIMENSIONS, described_facts, fact_table, load_star
from lotledger.plans.ledger import ENTRY_AMOUNT, ENTRY_ID
from lotledger.sources.target import Target
from tests.support import bag, record_plans, run_sql

DIMENSION_COLUMNS = [
    column for dimension in DIMENSIONS for column in dimension.roles.values()
]


def expected_facts(extract_dir):
    transactions_sql = sql_definition("return_accounting_transactions")
    return run_sql(
        f"SELECT DISTINCT ON ({ENTRY_ID}) * FROM ({transactions_sql}) ORDER BY gl_row_count",
        extract_dir,
    ).to_pylist()


def test_facts_resolve_dimensions_and_keys_are_stable_across_loads_and_restarts(
    spark, hostile_extract, tmp_path
):
    facts_df = jobs.transactions_star_load(spark, hostile_extract, str(tmp_path))
    target = Target(spark, str(tmp_path))
    actual = facts_df.collect()
    expected = expected_facts(hostile_extract)
    assert Counter(
        (row[ENTRY_ID], row.signed_amount, *(row[name] for name in DIMENSION_COLUMNS))
        for row in actual
    ) == Counter(
        (
            row[ENTRY_ID],
            row[ENTRY_AMOUNT]
            * (-1 if row["accounting_transaction_amount_type_name"] == "credit" else 1),
            *(
                None if row[name] in (0, "Unspecific") else row[name]
                for name in DIMENSION_COLUMNS
            ),
        )
        for row in expected
    )
    stored_df = fact_table(target).read()
    assert len(stored_df.columns) == 46 and not set(DIMENSION_COLUMNS) & set(
        stored_df.columns
    )
    assert bag(stored_df, ENTRY_ID, "gl_row_count") == Counter(
        (row[ENTRY_ID], row["gl_row_count"]) for row in expected
    )

    members = {
        dimension.name: bag(dimension.table(target).read()) for dimension in DIMENSIONS
    }
    for dimension in DIMENSIONS:
        keys, values = zip(*members[dimension.name].elements())
        assert len(set(keys)) == len(set(values)) == len(keys) and min(
            zip(keys, values)
        ) == (0, None)
        assert bag(dimension.table(target).read(before=1)) <= members[dimension.name]
        referenced_members = {
            (row[key], row[name])
            for row in actual
            for key, name in dimension.roles.items()
        }
        assert referenced_members <= members[dimension.name].keys()

    # Simulate the second load failing before it commits the fact table and the customer dimension.
    for table in (fact_table(target), DIMENSIONS[4].table(target)):
        Path(table.path, "batch-00000001", "_SUCCESS").unlink()
    load_star(target, jobs.return_accounting_transactions(spark, hostile_extract))
    assert bag(described_facts(target)) == Counter(map(tuple, actual))
    assert {
        dimension.name: bag(dimension.table(target).read()) for dimension in DIMENSIONS
    } == members


def test_overlapping_loads_reconcile_ledger_once(spark, hostile_extract, monkeypatch):
    recorded_plans = record_plans(spark, monkeypatch)
    loaded_batches = []
    monkeypatch.setattr(
        "lotledger.jobs.star.load_star",
        lambda star, transactions: loaded_batches.append(bag(transactions)),
    )
    monkeypatch.setattr("lotledger.jobs.star.described_facts", lambda star: None)
    jobs.transactions_star_load(spark, hostile_extract)
    assert loaded_batches[0] and loaded_batches[0] < loaded_batches[1]
    assert (
        sum(
            "gl_interface_ref3" in plan and "gl_interface_desc" in plan
            for plan in recorded_plans
        )
        == 1
    )
