"""Topic classification of lines, trained on past messages."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.functions import text

# With feature hashing, model size depends on the number of topics but not on the vocabulary size.
_NUM_HASHED_FEATURES = 2**16
# Naive Bayes counts each token once. The length token is repeated, as it is as informative as several words.
_LENGTH_FEATURE_WEIGHT = 4


def route_lines(training: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``predicted_topic`` to ``lines``, using only the ``line`` column.

    ``training`` contains (topic, line) rows. If it is empty, the prediction is null.
    """
    if training.isEmpty():
        return lines.withColumn("predicted_topic", F.lit(None).cast("string"))
    tokens = _tokenize(F.col("line"))
    model = Pipeline(
        stages=[
            StringIndexer(
                inputCol="_topic", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="_tokens",
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            NaiveBayes(smoothing=0.05),
        ]
    ).fit(training.select(F.col("topic").alias("_topic"), tokens.alias("_tokens")))
    indexer, hasher, classifier = model.stages
    predictions = classifier.transform(
        hasher.transform(lines.withColumn("_tokens", tokens))
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_topic",
        labels=indexer.labelsArray[0],
    )
    return label_decoder.transform(predictions).select(
        *lines.columns, "predicted_topic"
    )


def _tokenize(line: Column) -> Column:
    """Return the line's distinct words, masked from their first digit on, plus bucketed word-count tokens."""
    words = text.split_on_spaces(F.regexp_replace(F.lower(line), r"[0-9][^ ]*", "0"))
    # The space prevents the length token from colliding with a word.
    length_token = F.concat(
        F.lit("length "), F.floor(F.log2(F.size(words) + 1) * 3).cast("string")
    )
    return F.concat(
        F.array_distinct(words), F.array_repeat(length_token, _LENGTH_FEATURE_WEIGHT)
    )
