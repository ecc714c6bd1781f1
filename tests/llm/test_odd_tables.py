"""Repeated ids, ties and empty tables through every corpus job; the texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorflow.llm import bpe, exact_dedup, html_extraction, language_id, multi_index, packing, queries, sharding, simhash, token_files, url_filter
from tests.llm.rows import documents

BYTES, WORDS = queries.vocabulary("byte_bpe_50k.json"), queries.vocabulary("word_bpe_49k.json")


def _tokens(docs, path):
    token_files.write_token_blocks(docs, BYTES, path)
    return token_files.read_token_blocks(docs.sparkSession, path)


# Each job with the column that tells which document a row is about.
JOBS = {
    "near copies": lambda docs, path: simhash.near_duplicates(docs),
    "exact copies": lambda docs, path: exact_dedup.exact_duplicates(docs),
    "languages": lambda docs, path: language_id.identify_languages(docs.withColumn("lang", F.lit("en"))),
    "shards": lambda docs, path: sharding.assign_shards(docs, 3),
    "round trip": lambda docs, path: bpe.encode_and_decode(docs, BYTES),
    "token blocks": _tokens,
    "packing": lambda docs, path: packing.pack_documents(docs, WORDS).where("piece = 0"),
}


@pytest.mark.parametrize("job", JOBS)
def test_every_row_counts_even_if_its_id_repeats(spark, tmp_path, job):
    docs = documents(spark, ["same text here", "same text here", None, "other"]).where("doc_id is not null")
    twice = docs.union(docs.withColumn("text", F.concat(F.lit("new "), F.col("text"))))
    rows = JOBS[job](twice, f"{tmp_path}/out").groupBy("doc_id").count().collect()
    assert {row["doc_id"]: row["count"] for row in rows} == dict.fromkeys(range(4), 2)
    assert JOBS[job](docs.limit(0), f"{tmp_path}/none").count() == 0


def test_repeated_pages_and_vectors(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "<p>One"), (1, "http://a.org/y", "<p>Two"), (2, None, None)], "page_id long, url string, html string")
    assert sorted(row["text"] for row in html_extraction.extract_main_text(pages).collect()) == ["", "One", "Two"]
    judged = url_filter.judge_urls(pages).groupBy("page_id").count().collect()
    assert {row["page_id"]: row["count"] for row in judged} == {1: 2, 2: 1}
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.1]), (1, [0.5, 0.5]), (3, [1.0])], "vec_id long, embedding array<double>")
    found = multi_index.nearest_vectors(vectors, 2).collect()
    assert [(row["vec_id"], round(row["score"], 3)) for row in sorted(found, key=lambda row: row["rank"])] == [(3, 1.0), (1, 0.995), (1, 0.707)]


def test_pipeline_of_an_empty_table(spark, tmp_path):
    docs = documents(spark, []).withColumn("lang", F.lit(None).cast("string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_a_text_of_more_shingles_than_a_block(monkeypatch):
    text = " ".join(f"word{k % 97}" for k in range(500))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "_WORD_BLOCK", 64)
    assert simhash.fingerprint(text) == whole != 0
