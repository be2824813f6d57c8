"""Corpus pipeline: filter by language, deduplicate, mix sources and encode to token ids.

Each stage's result is written as Parquet to the shared folder and read back by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundgauge.llm import bpe
from fundgauge.llm.chunks import resolve_tokenizer_path
from fundgauge.llm.documents import read_documents, text_or_empty
from fundgauge.llm.exact_dedup import drop_exact_duplicates
from fundgauge.llm.language import filter_known_languages, learn_profiles
from fundgauge.llm.mixing import mix_to_weights
from fundgauge.llm.near_dedup import drop_near_duplicates
from fundgauge.llm.recipe import BYTE_TOKENIZER, build_mixture_levels
from fundgauge.session import written


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or in none of the labelled languages; fill in missing labels."""
    return filter_known_languages(docs, learn_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Blank texts are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match the recipe's mixture weights."""
    return mix_to_weights(docs, build_mixture_levels(), epoch_column=None)


def bpe_encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ``ids`` and flag whether encoding is lossless."""
    encoded = bpe.encode(docs, resolve_tokenizer_path(BYTE_TOKENIZER), verify=True)
    is_lossless = encoded["decoded"] == text_or_empty()
    return encoded.withColumn("is_lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("bpe_encode", bpe_encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
