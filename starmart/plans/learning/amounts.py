"""Estimate assignment amounts, to quantify the spend in rows that the load drops because the amount is missing."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import literal_array
from starmart.functions.dates import duration_days
from starmart.functions.text import is_missing, extract_words
from starmart.operators.dimensions import SOURCE
from starmart.operators.joins import lookup_join
from starmart.plans import assignments as A
from starmart.plans.learning.examples import load_examples
from starmart.sources.scratch import materialize

# Number of feature hash buckets: few enough for the regression to be solved exactly in one pass.
NUM_HASH_FEATURES = 1 << 9

# Shrinkage prior: a unit's mean residual gets half weight at this many rows.
UNIT_PRIOR_ROWS = 5

# Logs of the smallest and (rounded up) largest positive amount that a landing table can hold.
LOG_AMOUNT_RANGE = (-4.6, 36.9)


def estimate_amounts(df: DataFrame) -> DataFrame:
    """Add ``estimated_importo`` from a model trained on the rows that have a positive amount and are not held out.

    A ridge regression predicts the log amount from hashed features. The unit has too high a cardinality to be a
    feature, so each unit's mean residual, shrunk towards zero, is added afterwards. The estimate is null only if
    there are no training rows.
    """
    is_training = (F.col(A.AMOUNT) > 0) & ~F.col("held_out")
    if df.filter(is_training).isEmpty():
        return df.withColumn("estimated_importo", F.lit(None).cast("double"))

    featurized = df.withColumns(
        {"slots": _hash_features(), "unit": F.lower(A.UNIT), "label": F.log(A.AMOUNT)}
    )
    predicted = featurized.withColumn(
        "prediction", _fit_prediction_expr(featurized.filter(is_training))
    )

    offset = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + UNIT_PRIOR_ROWS
    )
    unit_offsets = materialize(
        predicted.filter(is_training).groupBy("unit").agg(offset.alias("level")),
        "price-levels",
    )
    lower_bound, upper_bound = map(F.lit, LOG_AMOUNT_RANGE)
    estimate = F.exp(
        F.least(
            F.greatest(F.col("prediction") + F.zeroifnull("level"), lower_bound),
            upper_bound,
        )
    )
    return lookup_join(predicted, unit_offsets, ["unit"]).select(
        *df.columns, estimate.alias("estimated_importo")
    )


def _hash_features() -> Column:
    """Hash a row's source, code, start year and binned duration, plus the subject's words if the code is missing."""
    duration_bin = F.floor(2 * F.log1p(duration_days(A.START, A.END)))
    features = {
        "source": F.col(SOURCE),
        "code": F.lower(F.trim(A.CODE)),
        "year": F.year(A.START),
        "days": duration_bin,
    }

    def to_bucket(name: str, value: Column) -> Column:
        return F.pmod(F.hash(F.lit(name), value), F.lit(NUM_HASH_FEATURES))

    word_buckets = F.transform(
        extract_words(F.when(is_missing(A.CODE), F.col("subject"))),
        lambda word: to_bucket("word", word),
    )
    return F.array_union(
        F.array(*[to_bucket(name, value) for name, value in features.items()]),
        word_buckets,
    )


def _fit_prediction_expr(training: DataFrame) -> Column:
    """Regress ``label`` on ``slots`` and return the model as a column expression, so scoring builds no vectors.

    Rows with identical features are averaged and weighted by their count, which gives the same least-squares fit.
    """
    aggregated = training.groupBy("slots").agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    tokenized = materialize(aggregated, "traits").withColumn(
        "slots", F.col("slots").cast("array<string>")
    )
    vocabulary = [str(bucket) for bucket in range(NUM_HASH_FEATURES)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="slots", outputCol="features"
    )
    regression = LinearRegression(
        solver="normal", regParam=1e-4, standardization=False, weightCol="weight"
    )
    model = regression.fit(vectorizer.transform(tokenized))

    coefficients = literal_array(model.coefficients.toArray().tolist(), "double")
    return F.aggregate(
        "slots",
        F.lit(model.intercept),
        lambda acc, bucket: acc + F.get(coefficients, bucket),
    )


def missing_amount_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount of every landing row, without using its actual amount as a feature."""
    return estimate_amounts(load_examples(spark, data_dir)).select(
        SOURCE, A.ID, A.AMOUNT, "held_out", "estimated_importo"
    )
