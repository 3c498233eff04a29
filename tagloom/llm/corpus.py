"""Shared helpers for corpus operators: document keys and joining results back to documents.

A corpus is any DataFrame with ``doc_id`` and ``text``. Either may be null or duplicated, and other
columns may have any names. Per-document results are therefore keyed by ``KEY_COLUMNS``, two
non-null longs derived from the id and text. Rows with the same id and text share their results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tagloom.operators.lookup import Lookup
from tagloom.operators.membership import bloom_prefilter

KEY_COLUMNS = ["id_key", "text_key"]
KEY_SCHEMA = "id_key long, text_key long"

_DERIVED_COLUMN_EXPRS = {
    "id_key": "coalesce(cast(doc.doc_id AS long), 0L)",
    "text_key": "xxhash64(doc.doc_id IS NULL, doc.text)",
    "doc_id": "cast(doc.doc_id AS long)",
    "text": "cast(doc.text AS string)",
}


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS``, ``doc_id`` and ``text`` for every row."""
    return docs.alias("doc").selectExpr(
        *[f"{sql} AS {name}" for name, sql in _DERIVED_COLUMN_EXPRS.items()]
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    how: str = "left",
    on: Sequence[str] = tuple(KEY_COLUMNS),
) -> DataFrame:
    """Join ``docs`` (aliased ``doc``) to ``results`` (aliased ``found``, one row per key).

    Results are broadcast if their measured size is small enough, to avoid shuffling the texts.
    Otherwise both sides are shuffled, and Spark splits partitions skewed by duplicate rows. For an
    inner join, a Bloom filter drops most unmatched documents before the shuffle.
    """
    docs = docs.alias("doc")
    lookup = Lookup(results, on)
    if how == "inner" and not lookup.fits_broadcast:
        ids = lookup.table.select(on[0])
        docs = bloom_prefilter(
            docs, expr(_DERIVED_COLUMN_EXPRS[on[0]]), ids, lookup.figures["rows"]
        )
    hinted_results = lookup.table.hint(
        "broadcast" if lookup.fits_broadcast else "merge"
    )
    join_condition = expr(
        " AND ".join(f"{_DERIVED_COLUMN_EXPRS[name]} = found.{name}" for name in on)
    )
    return docs.join(hinted_results.alias("found"), join_condition, how)


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return expr(f"cast(coalesce({text_col}, '') AS binary)")


def to_valid_unicode(text_col: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return expr(f"make_valid_utf8(coalesce({text_col}, ''))")
