"""One job for each corpus operator: ``(spark, data_dir) -> DataFrame``.

Each applies its operator with production settings to the whole ``documents`` or
``pages`` table of a data folder and returns ids, counts and digests.  Jobs that
need a tokenizer file look for it in ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import bpe, class_ngrams, exact_dedup, language_id, near_dups, packing, quality_classifier, quality_rules, ranked_search, warc
from rentlens.llm.main_text import extract_articles
from rentlens.llm.token_alignment import align_tokens
from rentlens.session import scratch_folder
from rentlens.sources.raw import table_path


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every document line by line and say which documents are worth keeping."""
    cleaned = quality_rules.clean_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "share_left")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and read the archives back, with every stored
    payload checked against its digest."""
    path = scratch_folder(spark, "warc")
    warc.write_pages(_read(spark, data_dir, "pages"), path)
    columns = ["record_id", "record_type", "payload_digest", "payload_bytes", "refers_to"]
    return warc.read_warc(spark, path, columns, verify=True).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_of("refers_to").alias("refers_to"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a class-based language model of nine tenths of them."""
    return class_ngrams.score_corpus(_read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of them."""
    docs = _read(spark, data_dir, "documents")
    test = F.coalesce(language_id.held_out(F.col("doc_id")), F.lit(False))
    found = language_id.identify(docs, language_id.train(docs.where(~test)))
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with the same text and say which one of each group stays."""
    return exact_dedup.find_copies(_read(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents to token ids and decode them again."""
    return bpe.encode_documents(_read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document by two co-trained classifiers."""
    docs = _read(spark, data_dir, "documents")
    return quality_classifier.classify(docs, quality_classifier.train(docs, _read(spark, data_dir, "labels")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with nearly the same text and say which one of each group stays."""
    return near_dups.find_near_copies(_read(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Link the tokens that a byte-level and a piece tokenizer give all documents."""
    return align_tokens(_read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers),
                        tokenizer_file("piece_bpe_32k.model", tokenizers))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(_read(spark, data_dir, "benchmark"), _read(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(_read(spark, data_dir, "pages"))
