"""From raw documents to the token ids of a training mixture.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains the ``documents`` and ``labels`` tables. Each stage takes
``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the
last preserve the ``documents`` schema.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.reuse import pushdown_barrier
from riskframe.llm import bpe, queries, repeats, simhash, toxicity
from riskframe.llm.documents import unique_column_name
from riskframe.llm.mixing import mix_sources
from riskframe.session import get_session
from riskframe.sources.tables import read_table
from riskframe.storage.scratch import frees_scratch, materialize, release_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    training_docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(
        training_docs, queries.read_training_labels(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and drop documents emptied as a result."""
    had_text = unique_column_name(docs, "had_text")
    deduped = repeats.remove_repeats(docs.withColumn(had_text, F.col("text") != ""))
    deduped = deduped.withColumn(
        "n_chars", pushdown_barrier(F.length("text").cast("long"))
    )
    return deduped.filter(
        (F.col("n_chars") > 0) | ~F.col(had_text).eqNullSafe(True)
    ).drop(had_text)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled in two epochs appears twice."""
    epoch_col = unique_column_name(docs, "epoch")
    return mix_sources(docs, queries.corpus_mixture(), epoch=epoch_col).drop(epoch_col)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning its ``doc_id``, token ``ids`` and token count."""
    encoded = bpe.encode(docs, queries.load_corpus_vocabulary())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("byte_bpe", tokenise),
]


@frees_scratch
def _apply(stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str) -> DataFrame:
    return materialize(stage(docs.sparkSession, docs, sf_dir))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        previous_docs = docs
        docs = _apply(stage, docs, sf_dir)
        release_tables(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
