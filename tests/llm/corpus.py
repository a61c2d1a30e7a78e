"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from itertools import combinations

import pyarrow as pa

SYLLABLES = "ba be bi do du fa ge hi jo ka le mi no pu ra se ti vo wu zé".split()


def words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    return " ".join(words(num_words, seed))


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"x{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def table(spark, rows, **column_types):
    columns = zip(*rows) if rows else [[]] * len(column_types)
    return spark.createDataFrame(
        pa.table(
            list(map(pa.array, columns, column_types.values())), list(column_types)
        )
    )


def make_documents(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df, *names):
    """Add a string column for each name, with that name as its literal value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def smallest_linked(items, is_linked):
    """Return the smallest index in each item's connected component, with edges defined by ``is_linked``."""
    roots = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if roots[left] != roots[right] and is_linked(items[left], items[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return roots
