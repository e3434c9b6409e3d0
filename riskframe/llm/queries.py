"""Predefined corpus jobs over a directory of ``documents``, ``labels`` and ``pages`` tables.

Each job takes ``(spark, data_dir)`` and applies one operator to a whole table.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    bpe,
    language_model,
    line_rules,
    quality,
    repeats,
    simhash,
    toxicity,
)
from riskframe.llm.blocks import store
from riskframe.llm.bpe_ranks import Vocabulary
from riskframe.llm.documents import text_or_empty
from riskframe.llm.mixing import MixtureLevel, Mixture, mix_sources
from riskframe.llm.url_filter import ALLOW, BLOCK, Rule, UrlPolicy, classify_pages
from riskframe.sources.tables import read_table

FOLDS = 5
# Folds held out from classifier and language model training, respectively.
CLASSIFIER_HOLD_OUT = 0
LANGUAGE_MODEL_HOLD_OUT = 1
QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Sources for each curated domain; all other sources default to the web domain.
DOMAINS = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "news": ("src15", "src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "news": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02

URL_POLICY = UrlPolicy(
    rules=(
        Rule(ALLOW, "com", "/"),
        Rule(BLOCK, "example.com", "/en/"),
        Rule(ALLOW, "www.example.com", "/en/"),
        Rule(BLOCK, "net", "/es/"),
        Rule(BLOCK, "net", "/fr/"),
    ),
    # Hostname keywords that indicate advertising, gambling, pornography or spam.
    blocked_words=("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~_in_fold(CLASSIFIER_HOLD_OUT)
    )
    return labels.select("doc_id", F.col(label_col).cast("int").alias("label"))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: Column | str
) -> DataFrame:
    held_out = _in_fold(CLASSIFIER_HOLD_OUT).alias("held_out")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *extra_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passage count."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    scored = toxicity.score_toxicity(docs, model)
    return _select_predictions(
        scored, toxicity.THRESHOLD, F.size("passages").alias("n_passages")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and the number of lines classified as bad."""
    docs = _read_documents(spark, data_dir)
    model = quality.fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    bad_lines = F.filter("lines", lambda line: line["good"] < 0.5)
    counts = F.size("lines").alias("n_lines"), F.size(bad_lines).alias("n_bad_lines")
    return _select_predictions(
        quality.score_quality(docs, model), QUALITY_THRESHOLD, *counts
    )


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.from_file(Path(vocabulary_dir, VOCABULARY_FILE))


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    digests = [
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in lists
    ]
    return pa.array(digests, pa.string())


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_corpus_vocabulary(tokenizer_dir)
    digests = bpe.encode(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )
    # Each task runs the encoder and decoder in separate Python workers, so batches must be small.
    return store(digests)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.simhash_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def corpus_mixture() -> Mixture:
    """Build a mixture of 80% of corpus words by domain, language and source, up to two epochs."""
    curated = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAINS.items()
    )
    levels = (
        MixtureLevel(F.coalesce(*curated, F.lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    )
    return Mixture(levels, share=0.8, max_epochs=2, seed=42)


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    return mix_sources(_read_documents(spark, data_dir), corpus_mixture())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model fit on 80% of the corpus."""
    is_train = ~_in_fold(LANGUAGE_MODEL_HOLD_OUT)
    return language_model.score_documents(_read_documents(spark, data_dir), is_train)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate earlier documents, and hash the remainder."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return repeats.find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result after per-source boilerplate removal."""
    results = line_rules.apply_quality_rules(
        _read_documents(spark, data_dir), host="source"
    )
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return results.select(
        "doc_id", "measures.*", "base_failed", "kept", n_removed_lines
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or its host's links."""
    return classify_pages(read_table(spark, data_dir, "pages"), URL_POLICY)
