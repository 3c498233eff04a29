"""End-to-end pipeline tests and job checks against reference SQL. The toxic words are made up."""

import duckdb
import pytest

import corpus_pipeline
from tagloom.llm import bpe, queries
from tagloom.statements import build_statement
from tagloom.workspace import run_concurrently
from tests.llm.corpora import (
    collect_multiset,
    build_corpus,
    edge_case_rows,
    generate_words,
)


def write_input_tables(spark, data_dir, rows, labels, benchmark_items) -> str:
    tables = {
        "documents": build_corpus(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, out):
    texts = {
        n: generate_words(n, 80) + ["blorp", "znarf"] * (n % 5 == 0) for n in range(200)
    }
    question = generate_words("question", 20)
    texts[201] = [*texts[1], "more"]
    texts[202] = generate_words(202, 70) + texts[2][:60]
    texts[203] = generate_words(203, 70) + question
    texts[204] = generate_words(204, 70) + texts[5][:60]
    texts[206] = texts[3][:55] + texts[4][:55]
    rows = [(n, " ".join(words)) for n, words in texts.items()] + edge_case_rows()
    labels = [(n, int(n % 5 == 0)) for n in range(150)]
    data_dir = write_input_tables(
        spark, tmp_path / "data", rows, labels, [(1, " ".join(question))]
    )
    tokens = corpus_pipeline.run(spark, data_dir, str(out))

    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(out / stage))
        assert stage_df.dtypes == docs.dtypes
        removed_ids[stage] = {
            doc_id
            for (doc_id,) in collect_multiset(docs, "doc_id")
            - collect_multiset(stage_df, "doc_id")
        }
        docs = stage_df
    assert removed_ids == {
        "toxicity": set(range(0, 200, 5)),
        "jaccard_join": {201, 9007, 2**63 - 1, None},
        "substring_dedup": {206},
        "decontamination": {203},
    }
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    decoded = bpe.decode(tokens, bpe.load_vocabulary())
    assert collect_multiset(decoded, "*") == collect_multiset(
        docs.selectExpr("doc_id", "nvl(text, '') AS text"), "*"
    )
    assert {(202, " ".join(texts[202][:70])), (204, " ".join(texts[204]))} <= set(
        collect_multiset(decoded, "*")
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "name", ["substring_dedup", "benchmark_overlap", "near_duplicate_groups"]
)
def test_jobs_match_reference_sql(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    reference = connection.sql(build_statement(name))
    result = getattr(queries, name)(spark, data_dir)
    assert result.columns == reference.columns
    actual, expected = run_concurrently(spark, result.collect, reference.fetchall)
    assert sorted(map(tuple, actual)) == sorted(expected)
