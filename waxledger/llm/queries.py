"""Entry points that run each operator with production settings, given a Spark session and a data directory."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from waxledger.llm import (
    chat,
    exact_dedup,
    mixing,
    packing,
    pii,
    repeats,
    simhash,
    toxicity,
    url_filter,
)
from waxledger.llm.documents import read, table_path, text_or_empty
from waxledger.llm.neighbours import PermutationIndex
from waxledger.llm.tokens import Vocabulary
from waxledger.sources import scratch

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONFIG_KEY = "spark.waxledger.surrogates.secret"

# Target fractions of training tokens: high-quality text by language, plus a small share of low-quality text.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.05}

# Each source's target is proportional to the square root of its size, so that no single source dominates.
SOURCE_TEMPERATURE = 2.0

QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20

URL_RULES = """
    allow com/
    block example.com/en/
    allow www.example.com/en/
    block net/es/
    block net/fr/
"""


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from toxicity model training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(read(spark, data_dir, "documents"), labels)


def fit_training_mixture(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> mixing.Mixture:
    """Fit a mixture of ``docs`` to ``DOMAIN_WEIGHTS``, using a classifier trained on the labels in ``data_dir``."""
    corpus = read(spark, data_dir, "documents")
    labels = (
        read(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .join(corpus.select("doc_id", "lang"), "doc_id")
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") > 0, col("lang")
    )
    classifier = mixing.train_domain_classifier(
        corpus, labels.withColumn("domain", domain)
    )
    return mixing.fit_mixture(
        docs, classifier, DOMAIN_WEIGHTS, source_temperature=SOURCE_TEMPERATURE
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for insults and threats, and report its most toxic clause."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxicity.n_attacks",
        "toxicity.worst_kind",
        "toxicity.worst_clause",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant, with that participant as the assistant."""
    return chat.build_speaker_samples(
        read(spark, data_dir, "conversations"), Vocabulary.load(spark)
    )


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates.

    The key is read from ``spark.waxledger.surrogates.secret``. If unset, a random key is generated
    for the session, so its surrogates cannot be linked to those of any other session.
    """
    if spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, None) is None:
        spark.conf.set(SURROGATE_SECRET_CONFIG_KEY, secrets.token_hex(32))
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    rewritten_docs = pii.replace_personal_data(
        docs, spark.conf.get(SURROGATE_SECRET_CONFIG_KEY).encode()
    )
    return rewritten_docs.select(
        "doc_id", "text", size("surrogates").alias("n_replaced"), "surrogates"
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to reach the target domain and source weights."""
    return fit_training_mixture(
        spark, read(spark, data_dir, "documents"), data_dir
    ).rates()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    state_dir = scratch.new_temporary_folder(spark, "exact-dedup")
    dedup_results = (
        exact_dedup.Deduplicator(spark, table_path(data_dir, "documents"), state_dir)
        .catch_up()
        .verdicts()
    )
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id", "component_size")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read(spark, data_dir, "embeddings")
    neighbours = PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), N_NEIGHBOURS
    )
    return neighbours.sortWithinPartitions("query_id", "rank")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return removal statistics for each document."""
    return repeats.remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        (octet_length(text_or_empty()) - octet_length("repeats.kept"))
        .cast("bigint")
        .alias("n_removed"),
        size("repeats.removed").cast("bigint").alias("n_spans"),
        sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each web page by the longest matching URL rule, without normalizing the host."""
    rules = url_filter.parse_rules(URL_RULES.splitlines())
    classified_pages = url_filter.classify_urls(
        read(spark, data_dir, "pages"), rules, bare_host=False
    )
    return classified_pages.select("page_id", "judgement.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document tokens into training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        read(spark, data_dir, "documents"), Vocabulary.load(spark)
    )
