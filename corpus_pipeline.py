"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage reads the previous stage's output. All but the last preserve their input columns.
See the operators' docstrings for how null, empty and repeated rows are handled. No stage drops a
row for those reasons alone, except that repeated rows containing words are deduplicated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from tagloom.llm import bpe
from tagloom.llm.decontamination import drop_contaminated
from tagloom.llm.jaccard_join import drop_near_duplicates
from tagloom.llm.queries import read_table, toxicity_model
from tagloom.llm.repeats import remove_repeats
from tagloom.llm.toxicity import drop_toxic
from tagloom.session import build_session
from tagloom.sinks.tables import write_table
from tagloom.workspace import output_folder


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose all their words.

    If an ``n_chars`` column exists, it is recomputed for modified documents.
    """
    deduped_df = remove_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", expr("if(n_removed > 0, length(text), doc.n_chars)")
        )
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, packed ``token_ids`` and the decoded text's SHA-256."""
    tokens_df = bpe.round_trip(docs, bpe.load_vocabulary())
    return tokens_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate_documents),
    ("bpe", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under ``out_dir``."""
    output_root = output_folder(spark, out_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_root / name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("out", help="folder that gets one Parquet table per stage")
    options = parser.parse_args()
    run(build_session("tagloom corpus pipeline"), options.data, options.out)


if __name__ == "__main__":
    main()
