"""Corpus jobs ``(spark, folder) -> DataFrame`` over the tables ``documents``, ``pages`` and ``embeddings``.

``TOKENIZER_DIR`` names the folder of vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorflow.llm import (
    bpe, exact_dedup, fill_in_middle, html_extraction, kneser_ney, language_id, multi_index, packing, phrases, sharding, simhash, token_files, url_filter,
)
from sensorflow.session import new_run_dir
from sensorflow.sources.tables import read_table


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language with its probability."""
    return language_id.identify_languages(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into pieces and packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays among those of equal text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's main text, without menus, adverts and other boilerplate."""
    return html_extraction.extract_main_text(read_table(spark, folder, "pages"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL with the verdict to allow or block it, by rule or by its path template."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written as binary blocks and read back: place, number and checksum per document."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_blocks(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), path)
    return token_files.read_token_blocks(spark, path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot among 24 shards."""
    return sharding.assign_shards(read_table(spark, folder, "documents"))


def documents_encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    return bpe.encode_and_decode(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours, by cosine, of every fiftieth embedding."""
    return multi_index.nearest_vectors(read_table(spark, folder, "embeddings"), query_step=50)


def documents_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for filling in its middle: form, lengths, and checksums of the output and the text rebuilt from it."""
    return fill_in_middle.rearranged_checksums(read_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language that hold together best."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability by an n-gram model learned from four fifths of them."""
    return kneser_ney.score_documents(read_table(spark, folder, "documents"))
