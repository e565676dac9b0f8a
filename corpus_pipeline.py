"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.llm.language import UNDETERMINED, LanguageModel
from millwatch.llm.line_dedup import remove_repeated_lines
from millwatch.llm.mixing import sample_mixture
from millwatch.llm.queries import (
    MIXTURE_CONFIG,
    build_packing_plan,
    read_table,
    with_domain,
)
from millwatch.llm.simhash import drop_near_duplicates
from millwatch.session import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least ``MIN_LANGUAGE_SCORE`` and fill null ``lang`` values with the prediction.

    Null texts and texts without letters are dropped. If there are no labels to train on, all documents are dropped.
    """
    predictions_df = LanguageModel.fit(docs).identify(docs.select(*DOCUMENT_COLUMNS))
    accepted_df = predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate multi-line passages and drop documents that become blank as a result."""
    deduped_df = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    filtered_df = deduped_df.filter(r"n_removed_lines = 0 OR text RLIKE '\\S'")
    n_chars = F.expr("IF(n_removed_lines = 0, n_chars, length(text))")
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target domain, language and source weights."""
    return sample_mixture(
        with_domain(docs.select(*DOCUMENT_COLUMNS)), MIXTURE_CONFIG
    ).documents.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in a new subdirectory of ``out_dir``.

    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
