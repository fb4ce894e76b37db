"""Ready-to-run jobs over a folder of tables: each takes ``(spark, sf_dir)`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm import (decontamination, language, mixing, ngram_join, quality_classifier, quality_rules, simhash,
                          token_counts, token_table, url_filter, warc)
from tillroll.session import new_work_dir

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
ARCHIVE_DATE = "2024-01-31T00:00:00Z"
END_ID = 2


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document, for budgets and for finding costly boilerplate."""
    return token_counts.section_token_counts(_table(spark, sf_dir, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item found."""
    return decontamination.find_contained_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def certified_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's surface measures and whether certified rules keep it."""
    found = quality_rules.apply_quality_rules(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rule")


def token_id_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids and read them back: place, number and checksum per document."""
    path = new_work_dir(spark, "tokens")
    token_table.write_token_table(_table(spark, sf_dir, "documents"), path, tokenizer_file(), END_ID)
    return token_table.token_digests(token_table.read_token_table(spark, path))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    folder = new_work_dir(spark, "warc")
    index = warc.write_archives(_table(spark, sf_dir, "pages"), folder, ARCHIVE_DATE, least_bytes=0)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mix with sources weighted 1, 2, 3, 1, ... takes."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether every page's url is allowed, by rules or by what they taught."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def scored_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good; labels of one fold in four are never read."""
    docs, held_out = _table(spark, sf_dir, "documents"), _fold(4) == 2
    trusted = _table(spark, sf_dir, "labels").where(~held_out & (F.col("quality") == 1))
    return quality_classifier.score_quality(docs, trusted).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % similarity of their four-word shingles."""
    return ngram_join.ngram_jaccard_join(_table(spark, sf_dir, "documents"), width=4, percent=85)


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    groups = simhash.simhash_groups(_table(spark, sf_dir, "documents"), width=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; those of one fold in three teach nothing."""
    docs, held_out = _table(spark, sf_dir, "documents"), _fold(3) == 1
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, *model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "noise")
