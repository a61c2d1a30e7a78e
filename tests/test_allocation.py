"""Test the allocation operator against worked examples and exact rational arithmetic."""

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from lotledger.functions.money import prorate
from lotledger.operators.allocation import allocate

SCHEMA = "key string, line int, amount decimal(18,4), weight decimal(18,2)"

# Each case is (amount, weights, expected shares).
EXAMPLES = {
    "thirds": ("10", ["1", "1", "1"], ["3.33", "3.33", "3.34"]),
    "negative thirds": ("-10", ["1", "1", "1"], ["-3.33", "-3.33", "-3.34"]),
    "all zero": ("6", ["0", "0", "0"], ["6", "6", "-6"]),
    "one zero": ("3", ["0"], ["3"]),
    "cancelling": ("2", ["-5", "5"], ["-10", "12"]),
    "one null": ("4", [None, "8"], [None, "4"]),
    "all null": ("4", [None, None], [None, None]),
    "half a cent": ("0.005", ["7"], ["0.01"]),
    None: ("0.01", ["1", "1"], ["0.01", "0"]),
}


def to_decimal(text):
    return None if text is None else Decimal(text)


def round_to_cents(amount):
    cents = int(abs(Fraction(amount)) * 100 + Fraction(1, 2))
    return Decimal(cents if amount >= 0 else -cents) / 100


def collect_balanced_shares(spark, rows):
    result_df = allocate(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        "amount",
        "weight",
        ["weight", "line"],
    )
    return {(row.key, row.line): row.balanced_share for row in result_df.collect()}


def brute_force_shares(rows):
    groups = defaultdict(list)
    shares = {(key, line): None for key, line, _, _ in rows}
    for key, line, amount, weight in rows:
        if weight is not None:
            groups[key, amount].append((weight, line))
    for (key, amount), members in groups.items():
        total_weight = Fraction(sum(weight for weight, _ in members) or 1)
        for weight, line in members:
            shares[key, line] = round_to_cents(
                Fraction(amount) * Fraction(weight or 1) / total_weight
            )
        shares[key, max(members)[1]] += round_to_cents(amount) - sum(
            shares[key, line] for _, line in members
        )
    return shares


def test_worked_examples(spark, any_hot_threshold):
    rows, expected = [], {}
    for key, (amount, weights, shares) in EXAMPLES.items():
        rows += [
            (key, line, Decimal(amount), to_decimal(weight))
            for line, weight in enumerate(weights)
        ]
        expected |= {
            (key, line): to_decimal(share) for line, share in enumerate(shares)
        }
    assert collect_balanced_shares(spark, rows) == expected


def test_random_groups_match_exact_fractions(spark, any_hot_threshold):
    rng = random.Random(3)
    rows = []
    for key in range(200):
        amount = Decimal(rng.randint(-(10**7), 10**7)) / 10_000
        for line in range(rng.choice([1, 2, 3, 5, 40])):
            weight = rng.choice([None, 0, 500, -500, rng.randint(-(10**4), 10**7)])
            rows.append(
                (
                    str(key),
                    line,
                    amount,
                    None if weight is None else Decimal(weight) / 100,
                )
            )
    rng.shuffle(rows)
    assert collect_balanced_shares(spark, rows) == brute_force_shares(rows)


def test_prorate_avoids_double_rounding_just_under_half_a_cent(spark):
    cases = [
        ("0.01", "50000000", "100000000.01"),
        ("0.01", "50000000", "100000000"),
        ("9999999999.9999",) * 3,
    ]
    rows = [
        (
            Decimal(amount),
            round_to_cents(Decimal(weight)),
            round_to_cents(Decimal(base)),
        )
        for amount, weight, base in cases
    ]
    df = spark.createDataFrame(
        rows, "amount decimal(18,4), weight decimal(18,2), base decimal(28,2)"
    )
    shares = df.select(
        prorate(F.col("amount"), F.col("weight"), F.col("base"))
    ).collect()
    assert [share for (share,) in shares] == [0, Decimal("0.01"), 10**10]
