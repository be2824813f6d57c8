"""Queries that run each operator on the full tables in a data directory with production settings.

Queries with large outputs return digests instead, which can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, log1p, sha2

from fundgauge.llm import bpe
from fundgauge.llm.chunks import resolve_tokenizer_path
from fundgauge.llm.documents import read_documents, text_or_empty
from fundgauge.llm.exact_dedup import mark_exact_duplicates
from fundgauge.llm.language import identify_languages, learn_profiles
from fundgauge.llm.link_graph import (
    extract_hyperlinks,
    classify_urls,
    find_reprint_links,
)
from fundgauge.llm.mixing import mix_to_weights
from fundgauge.llm.near_dedup import mark_near_duplicates
from fundgauge.llm.recipe import (
    BYTE_TOKENIZER,
    END_ID,
    NUM_SHARDS,
    TRIAL_KEY,
    URL_RULES,
    WORD_TOKENIZER,
    build_mixture_levels,
)
from fundgauge.llm.records import read_records, write_records
from fundgauge.llm.sharding import assign_kd_shards
from fundgauge.llm.sketches import SimilarityConfig
from fundgauge.llm.surrogates import replace_with_surrogates
from fundgauge.session import new_scratch_path

# DuckDB reference implementations of exact and near deduplication. Not designed to scale.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
        lead(word, 4) OVER w
    ) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def pseudonymize_documents(
    spark: SparkSession, data_dir: str, key: str = TRIAL_KEY
) -> DataFrame:
    """Replace PII and secrets in each text. Pass your own ``key``; the default is for trial runs."""
    return replace_with_surrogates(
        read_documents(spark, data_dir).select("doc_id", "text"), key
    )


def export_token_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as token records, then read them back and summarize each record."""
    export_dir = output_dir or new_scratch_path(spark)
    write_records(
        read_documents(spark, data_dir),
        export_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_records(spark, export_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, partitioned by language, source and length."""
    dimensions = ["lang", "source", log1p("n_chars")]
    return assign_kd_shards(
        read_documents(spark, data_dir), dimensions, shards=NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 20% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(0))
    profiles = learn_profiles(docs.filter(~col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules or its host's links and reprints."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    links = extract_hyperlinks(pages).unionByName(find_reprint_links(pages))
    return classify_urls(pages, URL_RULES, links=links).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using an 85% Jaccard similarity threshold on five-word shingles."""
    return mark_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def build_training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to the recipe's weights, with a row for each epoch a document appears in."""
    return mix_to_weights(read_documents(spark, data_dir), build_mixture_levels())


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode(docs, resolve_tokenizer_path(BYTE_TOKENIZER), verify=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
