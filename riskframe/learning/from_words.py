"""Predict a record's category and severity from its description alone."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.arrays import dot_product
from riskframe.functions.cleaning import clean_category
from riskframe.functions.parsing import parse_severity
from riskframe.functions.text import has_words, words

# Words are hashed to this many features, so the model's size does not grow with the data.
_FEATURES = 2**16


def _with_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_FEATURES, binary=True
    )
    return hasher.transform(df.withColumn("words", words("description")))


def _with_class_probabilities(
    records: DataFrame, examples: DataFrame, label_col: str
) -> DataFrame:
    """Add the classes of ``label_col`` as ``values`` and their probabilities as ``beliefs``.

    Records whose description has no words are dropped. Uses naive Bayes, which trains in a single
    aggregation. Both arrays are null if there are no training examples.
    """
    with_words = records.filter(has_words("description"))
    classes = sorted(examples.agg(F.collect_set(label_col)).first()[0])
    classes_type = f"array<{examples.schema[label_col].dataType.simpleString()}>"
    if not classes:
        null_col = F.lit(None)
        return with_words.withColumns(
            {
                "values": null_col.cast(classes_type),
                "beliefs": null_col.cast("array<double>"),
            }
        )
    labelled = examples.withColumn(
        "label", F.array_position(F.lit(classes), F.col(label_col)) - 1
    )
    # Each task emits a full table of counts, so cap the task count at the number of cores.
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    train_df = _with_features(labelled).coalesce(n_cores)
    model = NaiveBayes(rawPredictionCol="", predictionCol="").fit(train_df)
    return model.transform(_with_features(with_words)).withColumns(
        {"values": F.lit(classes), "beliefs": vector_to_array("probability")}
    )


def suggest_categories(records: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return each raw record's most likely category alongside its stated category."""
    top_class = F.array_max(F.arrays_zip("beliefs", "values"))
    return _with_class_probabilities(records, stored_events, "category").select(
        "record_id",
        clean_category(F.col("category")).alias("stated_category"),
        top_class["values"].alias("predicted_category"),
        top_class["beliefs"].alias("probability"),
    )


def estimate_severities(records: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return each raw record's expected severity alongside its stated severity."""
    return _with_class_probabilities(records, stored_events, "severity").select(
        "record_id",
        parse_severity("severity").alias("stated_severity"),
        F.round(dot_product("beliefs", "values"), 6).alias("predicted_severity"),
    )
