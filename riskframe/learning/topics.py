"""Topic clustering for event descriptions."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.learning.vocabulary import find_frequent_words, explode_distinct_words
from riskframe.operators.skew import top_n_per_group, join_skewed, with_row_numbers
from riskframe.storage.scratch import frees_scratch, materialize

log = logging.getLogger(__name__)

_LABEL_WORDS = 4
_MAX_ITERATIONS = 20


def _compute_topic_word_weights(event_words: DataFrame, events: DataFrame) -> DataFrame:
    """Weight each word by the KL divergence of its category distribution from the overall one.

    Boilerplate occurs evenly across categories and gets almost no weight. With IDF weighting, it
    would form topics of its own.
    """
    category_counts = dict(events.groupBy("category").count().collect())
    # A small floor keeps weights non-zero when all events have the same category.
    divergence = F.lit(0.01)
    for category, count in sorted(category_counts.items()):
        prior = count / sum(category_counts.values())
        posterior = (F.count_if(F.col("category") == category) + prior) / (
            F.count("*") + 1
        )
        divergence += posterior * F.ln(posterior / prior)
    return event_words.groupBy("word").agg(divergence.alias("weight"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse Spark ML vector column via JSON parsing, the only built-in way to do so."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct([value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def _extract_centroids(model: KMeansModel, spark: SparkSession) -> DataFrame:
    """Return L2-normalized centroids as sparse (``topic_id``, ``index``, ``part``) rows."""
    centroids = np.array(model.clusterCenters())
    topic, index = np.nonzero(centroids)
    weights = centroids[topic, index] / np.linalg.norm(centroids, axis=1)[topic]
    columns = {
        "topic_id": topic.astype(np.int32),
        "index": index.astype(np.int32),
        "part": weights,
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


def _build_topic_labels(centroids: DataFrame, vocabulary: DataFrame) -> DataFrame:
    top_words = top_n_per_group(
        centroids, ["topic_id"], [F.desc("part"), "index"], _LABEL_WORDS, "place"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    by_topic = top_words.join(vocabulary, "index").groupBy("topic_id")
    return by_topic.agg(F.array_join(sorted_words, " ").alias("topic_label"))


@frees_scratch
def tag_topics(events: DataFrame, topics: int = 48, seed: int = 0) -> DataFrame:
    """Assign each event to one of at most ``topics`` topics, each labeled with its top words.

    Topics are k-means clusters over the frequent words of all descriptions. ``topic_fit`` is the
    cosine similarity to the topic centroid. Events with no frequent words get a null topic.
    """
    all_words = explode_distinct_words(events, "category")
    event_words = materialize(
        join_skewed(
            all_words, find_frequent_words(events), ["word"], spread_by="stored_id"
        )
    )
    indexed_words = with_row_numbers(
        _compute_topic_word_weights(event_words, events).withColumn("all", F.lit(0)),
        ["all"],
        ["word"],
    )
    vocabulary = materialize(
        indexed_words.selectExpr("word", "weight", "int(position - 1) AS index")
    )
    if not (vocab_size := vocabulary.count()):
        column_types = {
            "topic_id": "int",
            "topic_label": "string",
            "topic_fit": "double",
        }
        null_columns = (
            F.lit(None).cast(dtype).alias(name) for name, dtype in column_types.items()
        )
        return events.select("stored_id", "category", *null_columns)

    normalized_weights = F.transform(
        "entries.weight", lambda weight: weight / F.col("length")
    )
    vectors = materialize(
        join_skewed(event_words, vocabulary, ["word"], spread_by="stored_id")
        .groupBy("stored_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "weight"))).alias("entries"),
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
        )
        .withColumn(
            "features",
            _sparse_vector(vocab_size, F.col("entries.index"), normalized_weights),
        )
    )
    # The block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=topics, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.01, solver="row"
    )
    model = kmeans.setPredictionCol("topic_id").fit(vectors)
    if model.summary.numIter == _MAX_ITERATIONS:
        log.warning("the themes had not settled after %d iterations", _MAX_ITERATIONS)

    centroids = _extract_centroids(model, events.sparkSession)
    predictions = model.transform(vectors)
    entries = predictions.select("stored_id", "topic_id", "length", F.inline("entries"))
    similarities = (
        join_skewed(
            entries, centroids, ["topic_id", "index"], "left", spread_by="stored_id"
        )
        .groupBy("stored_id", "topic_id")
        .agg(F.expr("round(sum(coalesce(part, 0) * weight / length), 6) AS topic_fit"))
        .join(F.broadcast(_build_topic_labels(centroids, vocabulary)), "topic_id")
    )
    tagged = events.join(similarities, "stored_id", "left")
    return tagged.select(
        "stored_id", "category", "topic_id", "topic_label", "topic_fit"
    )
