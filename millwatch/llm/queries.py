"""Jobs that run each text operator on a directory of Parquet tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.functions.scalars import map_literal, text
from millwatch.llm import warc
from millwatch.llm.exact_dedup import find_exact_duplicates
from millwatch.llm.language import LanguageModel
from millwatch.llm.line_dedup import remove_repeated_lines
from millwatch.llm.mixing import Level, MixtureConfig, sample_mixture
from millwatch.llm.packing import pack_documents
from millwatch.llm.quality_classifier import classify_quality
from millwatch.llm.quality_rules import apply_quality_rules
from millwatch.llm.simhash import find_near_duplicates
from millwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    build_page_vocabulary,
)
from millwatch.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Sources in each curated domain. Unlisted sources default to the web domain.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
MIXTURE_CONFIG = MixtureConfig(
    levels=(
        Level("domain", {"web": 0.55, "books": 0.15, "news": 0.2, "science": 0.1}),
        Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.02),
        Level("source"),
    ),
    max_epochs=2,
    seed=42,
)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's source."""
    domain_by_source = {
        source: text(domain)
        for domain, sources in DOMAINS.items()
        for source in sources
    }
    return docs.withColumn(
        "domain",
        F.expr(
            f"nvl(try_element_at({map_literal(domain_by_source, 'string')}, source), 'web')"
        ),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and replace each piece's token IDs with their CRC32 checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    pieces = pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def _fold_index(n_folds: int) -> str:
    return f"crc32(string(doc_id)) % {n_folds}"


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's sequence ID and offset."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its connected component of near-duplicates."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(f"{_fold_index(4)} != 2")).identify(
        docs.select("doc_id", "text")
    )
    return predictions.selectExpr(
        "doc_id", f"{_fold_index(4)} <=> 2 AS held_out", "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture weighted by ``MIXTURE_CONFIG``, with one row per sampled document and epoch."""
    mixture = sample_mixture(
        with_domain(read_table(spark, data_dir, "documents")), MIXTURE_CONFIG
    )
    return mixture.documents.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "draw"
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and flag the documents to keep, based on the weighted votes of the quality rules."""
    labeled = apply_quality_rules(read_table(spark, data_dir, "documents")).documents
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return labeled.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"{_fold_index(3)} != 1"
    )
    scored = classify_quality(
        read_table(spark, data_dir, "documents"), train_labels
    ).documents
    return scored.selectExpr(
        "doc_id", f"{_fold_index(3)} <=> 1 AS held_out", "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read them back and return record metadata."""
    chunks = warc.pages_to_chunks(read_table(spark, data_dir, "pages"))
    archives = warc.write_archives(
        chunks, out_dir or new_scratch_path(spark, "archives")
    )
    return warc.describe_records(warc.read_archives(archives)).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among those with the same whitespace-normalized text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the words in the URL."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, build_page_vocabulary(pages), URL_RULES).drop(
        "host_words"
    )
