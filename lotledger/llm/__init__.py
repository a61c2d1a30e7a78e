"""Prepare text corpora for language-model training: filtering, deduplication, tokenization and sharding.

Each operator has its own module and works on DataFrames. `lotledger.llm.queries` applies them to a
directory of corpus tables. Nothing outside this package depends on it.
"""
