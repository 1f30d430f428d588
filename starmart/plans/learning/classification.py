"""Predict a classification code from an assignment's subject."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import extract_words
from starmart.operators.dimensions import SOURCE
from starmart.plans import assignments as A
from starmart.plans.learning.examples import load_examples

# Words are hashed into this many features, which bounds the model size regardless of the vocabulary.
WORD_FEATURES = 1 << 13

MAX_CODES = 1000


def predict_codes(df: DataFrame, max_codes: int = MAX_CODES) -> DataFrame:
    """Add ``predicted_code`` using naive Bayes, trained on the subject words of labelled rows that are not held out.

    Training is one aggregation and scoring needs no shuffle. A subject without words gets the most frequent code;
    the prediction is null only if there are no training rows. Training uses only the ``max_codes`` most frequent
    codes, which bounds the model size however dirty the codes are. Every row is scored.
    """
    hasher = HashingTF(
        numFeatures=WORD_FEATURES, binary=True, inputCol="words", outputCol="features"
    )
    featurized = hasher.transform(df.withColumn("words", extract_words("subject")))
    training = A.filter_not_null(featurized, A.CODE).filter("NOT held_out")
    codes = [
        row[0]
        for row in training.groupBy(A.CODE)
        .count()
        .orderBy(F.desc("count"), A.CODE)
        .take(max_codes)
    ]
    if not codes:
        return df.withColumn("predicted_code", F.lit(None).cast("string"))

    indexer = StringIndexerModel.from_labels(
        codes, inputCol=A.CODE, outputCol="label", handleInvalid="skip"
    )
    model = NaiveBayes(smoothing=0.5, probabilityCol="", rawPredictionCol="").fit(
        indexer.transform(training)
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_code", labels=indexer.labels
    )
    return decoder.transform(model.transform(featurized)).select(
        *df.columns, "predicted_code"
    )


def classification_prediction(
    spark: SparkSession, data_dir: str, max_codes: int = MAX_CODES
) -> DataFrame:
    """Predict a code for every landing row, to impute missing codes and help spot incorrect ones."""
    predicted = predict_codes(
        load_examples(spark, data_dir), max_codes
    ).withColumnRenamed(A.CODE, "known_code")
    return predicted.select(SOURCE, A.ID, "known_code", "held_out", "predicted_code")
