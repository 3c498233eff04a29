"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

Long outputs are reported as SHA-256 digests so that runs can be compared cheaply.
"""

import hashlib
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tagloom.llm import bpe, chat_template, sharding
from tagloom.llm.batches import Rows, map_partitions
from tagloom.llm.chat import format_chats
from tagloom.llm.decontamination import measure_contamination
from tagloom.llm.jaccard_join import find_similarity_groups
from tagloom.llm.language import identify_languages, train_language_profiles
from tagloom.llm.licenses import scan_licenses
from tagloom.llm.neighbour_graph import build_graph
from tagloom.llm.positional_index import PositionalIndex
from tagloom.llm.recall import search_with_target_recall
from tagloom.llm.repeats import remove_repeats
from tagloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tagloom.workspace import output_folder

QUERY_STRIDE = 50
SHARDS = 40

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Several copies of each batch are held off-heap, where executors have little memory.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set. Null ids are never held out."""
    return expr("crc32(string(doc_id)) % 4 <=> 2").alias("held_out")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents.

    Returns each document's total and removed word counts and a digest of the remaining text.
    """
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "
    )
    return deduplicated.select(
        "doc.doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles built from the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is rejected as toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out(), "score", "predicted")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.load_vocabulary(vocabulary_path)).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and its best-matching passage."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = QUERY_STRIDE
) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by ``query_stride``.

    The search is approximate, and the beam width is increased until recall is safely above 0.9.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_stride == 0)
    return search_with_target_recall(build_graph(embeddings), queries).found


def benchmark_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure each document's benchmark contamination in matched words and benchmark items.

    The positional index is written to ``out_dir``.
    """
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"), out_dir)
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    groups = find_similarity_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back and hash each one's turns and loss-masked text.

    Hashing is sequential, so a conversation's parts are streamed through a single task in order.
    """
    parts = (
        format_chats(turns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    loss_spans_sql = "flatten(transform(filter(turns, t -> t.loss), t -> array(t.text_start, t.text_end)))"
    return map_partitions(
        parts.selectExpr("conv_id", "text", loss_spans_sql),
        _digest_conversations,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and a ``slot`` within it, balancing shards by size in bytes.

    The slot map is saved to ``out_dir``. If one already exists there, it is rebalanced.
    """
    slot_map_dir = output_folder(spark, out_dir, "slot_maps")
    doc_stats = sharding.compute_doc_stats(read_table(spark, data_dir, "documents"))
    slot_map = sharding.plan_shards(
        doc_stats, shards, sharding.SlotMap.load(slot_map_dir)
    )
    slot_map.save(slot_map_dir)
    return sharding.assign_shards(doc_stats, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "cast(NULL AS int) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def _digest_conversations(parts: Rows) -> Rows:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, rendered, loss_spans in conv_parts:
            turns = chat_template.parse(rendered)
            loss_text = "".join(
                chat_template.unescape(rendered[start:end])
                for start, end in loss_spans.reshape(-1, 2)
            )
            turns_hasher.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hasher.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(rendered)
        turns_sha256 = turns_hasher.hexdigest()
        loss_sha256 = loss_hasher.hexdigest()
        yield conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars
