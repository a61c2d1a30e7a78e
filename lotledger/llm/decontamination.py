"""Detect benchmark contamination in training documents using a positional inverted index.

The index stores one posting (term, document, position) for every word in the corpus. Phrase lookup
begins with the rarest term: each of its positions, minus the term's offset in the phrase, is a
candidate start. Candidates are intersected with the postings of the second rarest term, and the few
that remain with those of all other terms. The long posting lists of common words are therefore only
probed, never joined to phrases. Everything is Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.frames import prefilter_by_key, text_or_empty
from lotledger.operators.joins import lookup_join
from lotledger.sources.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (words covered by a match) and the sorted matching ``item_ids`` per document id.

    See `find_matches` for the matching rules. Null or empty text has no words, and text is never
    truncated. Rows sharing an id, including a null id, form one document with all their words, so
    duplicate rows have no effect. Items with a null id count towards ``n_hit`` but are not listed.
    Other columns are ignored. Empty ``docs`` returns no rows; an empty ``benchmark`` produces no hits.
    """
    index = build_index(docs, id_column, text_column)
    matches = materialize(find_matches(index, benchmark, window_words, slop), "matches")
    spans = matches.select("doc", "first_word", "last_word").distinct()
    hit_positions = spans.select(
        "doc", F.explode(F.sequence("first_word", "last_word")).alias("position")
    )
    metric_dfs = [
        index.groupBy("doc").agg((F.max("position") + 1).cast("long").alias("n_words")),
        hit_positions.groupBy("doc").agg(F.count_distinct("position").alias("n_hit")),
        matches.select("doc", "item_id"),
    ]
    metrics = (
        metric_dfs[0].unionByName(metric_dfs[1], True).unionByName(metric_dfs[2], True)
    )
    return metrics.groupBy(F.col("doc").alias(id_column)).agg(
        F.coalesce(F.max("n_words"), F.lit(0)).alias("n_words"),
        F.coalesce(F.max("n_hit"), F.lit(0)).alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )


def build_index(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialize the postings (``term``, ``doc``, zero-based ``position``) for reuse across benchmarks.

    A document without words has one posting whose term and position are null.
    """
    words = docs.select(
        F.col(id_column).alias("doc"), F.posexplode_outer(_extract_words(text_column))
    )
    return materialize(
        words.select(
            _normalize_term(F.col("col")).alias("term"),
            "doc",
            F.col("pos").alias("position"),
        ),
        "index",
    )


def find_matches(
    index: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Search the index for all occurrences of each sliding window of the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words, or the whole item if shorter. A ``slop`` of 0
    requires an exact phrase match. Otherwise each word may be up to ``slop`` positions from its expected
    position relative to the window's rarest word, and its nearest occurrence is used. Returns ``doc``,
    ``item_id``, ``item_word`` (the window's offset in the item), ``first_word`` and ``last_word`` (the
    span in the document), and ``exact``.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive and slop must not be negative.")
    windows = materialize(_build_windows(benchmark, window_words), "windows")
    terms = materialize(_rank_terms_by_rarity(windows, index), "terms")

    rarest_terms = terms.filter("rarity = 1")
    candidates = lookup_join(
        prefilter_by_key(index, "term", rarest_terms), rarest_terms, ["term"], "inner"
    ).select(
        "phrase",
        "doc",
        (F.col("position") - F.col("offset")).alias("start"),
        F.col("position").alias("first_word"),
        F.col("position").alias("last_word"),
        F.lit(True).alias("exact"),
    )
    candidates = materialize(
        _intersect_postings(candidates, terms.filter("rarity = 2"), index, slop),
        "starts",
    )
    matches = _intersect_postings(
        candidates,
        terms.filter("rarity > 2"),
        prefilter_by_key(index, "doc", candidates.select("doc").distinct()),
        slop,
    )
    return lookup_join(matches, windows.drop("words"), ["phrase"], "inner").select(
        "doc", "item_id", "item_word", "first_word", "last_word", "exact"
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, index: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates with a matching posting for each of their phrase's ``terms``, and extend their spans."""
    phrase_terms = terms.groupBy("phrase").agg(
        F.collect_list(F.struct("term", "offset")).alias("needed")
    )
    required_terms = lookup_join(candidates, phrase_terms, ["phrase"]).select(
        *candidates.columns, F.inline_outer("needed")
    )
    probes = required_terms.withColumn(
        "shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    )
    postings = prefilter_by_key(index, "term", terms).toDF(
        "found_term", "found_doc", "position"
    )
    join_conditions = [
        F.col("doc").eqNullSafe(F.col("found_doc")),
        F.col("start") + F.col("offset") + F.col("shift") == F.col("position"),
        F.col("term") == F.col("found_term"),
    ]
    shift = F.when(F.col("position").isNotNull(), F.col("shift"))
    # Break ties between equidistant occurrences in favour of the earlier one.
    nearest_position = F.min_by("position", F.abs(4 * shift + 1)).alias("position")
    term_positions = (
        probes.join(postings, join_conditions, "left")
        .groupBy(*candidates.columns, "offset")
        .agg(nearest_position)
    )
    is_exact = F.col("position").eqNullSafe(F.col("start") + F.col("offset"))
    spans = term_positions.groupBy("phrase", "doc", "start").agg(
        F.min(F.least("first_word", "position")).alias("first_word"),
        F.max(F.greatest("last_word", "position")).alias("last_word"),
        F.every(F.col("exact") & is_exact).alias("exact"),
        (F.count("position") == F.count("offset")).alias("complete"),
    )
    return spans.filter("complete").drop("complete")


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build each item's sliding windows. Identical windows share a ``phrase`` hash and are looked up once."""
    items = benchmark.select(
        "item_id", F.transform(_extract_words("text"), _normalize_term).alias("words")
    ).filter(F.size("words") > 0)
    offsets = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    windows = items.select(
        "item_id",
        F.posexplode(
            F.transform(
                offsets, lambda offset: F.slice("words", offset + 1, window_words)
            )
        ),
    )
    phrase_hash = F.unhex(F.md5(F.array_join("words", " ")))
    return (
        windows.toDF("item_id", "item_word", "words")
        .distinct()
        .withColumn("phrase", phrase_hash)
    )


def _rank_terms_by_rarity(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Return each phrase's terms with their ``offset`` and ``rarity`` rank, where rank 1 has the fewest postings."""
    terms = windows.select(
        "phrase", F.posexplode("words").alias("offset", "term")
    ).distinct()
    term_counts = (
        prefilter_by_key(index, "term", terms.select("term").distinct())
        .groupBy("term")
        .count()
    )
    window_spec = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        lookup_join(terms, term_counts, ["term"])
        .withColumn("rarity", F.row_number().over(window_spec))
        .drop("count")
    )


def _extract_words(column: str) -> Column:
    return F.regexp_extract_all(text_or_empty(column), F.lit(WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also change non-ASCII letters."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )
