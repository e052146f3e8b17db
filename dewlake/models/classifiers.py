"""Review classifiers trained on earlier reviews: text sentiment, and whether the reviewer would recommend the product.

Both are logistic regressions over hashed tokens, so the model has a fixed size however large the vocabulary grows.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions.reviews import REVIEW_KEY, THUMB_DOWN, THUMB_UP, rating_polarity
from dewlake.functions.text import words
from dewlake.functions.times import time_literal
from dewlake.operators.groups import first_per_key
from dewlake.reports.history import distinct_reviews
from dewlake.session import repartition_across_cores
from dewlake.sources.scratch import materialize, new_folder


def review_sentiment(bronze_reviews: DataFrame, cutoff: date) -> DataFrame:
    """Score the sentiment, from 0 to 1, of each review first seen on or after `cutoff` (or at an unknown time).

    The model is trained on earlier reviews, deduplicated and labelled by star rating. Tokens include bigrams so that
    `not greasy` can differ from `greasy`. The output `label` is for evaluation only and does not affect the score.
    """
    label = rating_polarity(F.col("rating"))
    reviews = _build_labelled_examples(
        distinct_reviews(bronze_reviews).withColumn("label", label), cutoff
    )
    tokenized = NGram(n=2, inputCol="words", outputCol="pairs").transform(reviews)
    tokenized = tokenized.withColumn("tokens", F.concat("words", "pairs"))
    training_df = tokenized.filter(F.col("past") & F.col("label").isNotNull())
    return _fit_and_score(training_df, tokenized.filter(~F.col("past")), "score")


def missing_thumb_prediction(bronze_reviews: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of a recommendation for reviews without a thumb and those from `cutoff` on.

    Cleaning treats a missing thumb as negative, which biases every product downwards. The model is trained on the
    ratings and words of earlier reviews that have a thumb.
    """
    label = (
        F.when(F.col("thumb") == THUMB_UP, 1)
        .when(F.col("thumb") == THUMB_DOWN, 0)
        .alias("label")
    )
    raw_reviews = bronze_reviews.select(
        F.col("id").alias("review_id"), *REVIEW_KEY, label, "created_at"
    )
    reviews = _build_labelled_examples(
        first_per_key(
            raw_reviews, REVIEW_KEY, ["review_id"], first_seen=F.min("created_at")
        ),
        cutoff,
    )
    reviews = reviews.withColumn(
        "tokens", F.array_append("words", F.concat_ws("=", F.lit("stars"), "rating"))
    )
    is_training = F.col("past") & F.col("label").isNotNull()
    return _fit_and_score(
        reviews.filter(is_training), reviews.filter(~is_training), "probability"
    )


def _build_labelled_examples(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Tokenize deduplicated, labelled reviews into `words`, and flag those first seen before `cutoff` as `past`."""
    is_past = (
        (F.col("first_seen") < time_literal(cutoff)).eqNullSafe(True).alias("past")
    )
    examples = materialize(
        reviews.select("review_id", "label", "rating", "review_text", is_past)
    )
    return repartition_across_cores(examples, "review_id").withColumn(
        "words", words(F.col("review_text"))
    )


def _fit_and_score(
    training_df: DataFrame, scoring_df: DataFrame, output_col: str
) -> DataFrame:
    """Fit on the `tokens` of `training_df`; return `review_id`, `label` and P(label=1) as `output_col` for `scoring_df`.

    If the training data lacks either class, no model is fitted and all rows get the Laplace-smoothed positive rate.
    """
    total, positives = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).collect()[0]
    if positives in (0, total):
        return scoring_df.select(
            "review_id", "label", F.lit((positives + 1) / (total + 2)).alias(output_col)
        )
    hashing_tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16)
    estimator = LogisticRegression(
        maxIter=25, tol=1e-4, regParam=2 / total, standardization=False
    )
    # Save and reload to drop the training summary, which references the session and need not be serialized to tasks.
    model_path = f"{new_folder(training_df.sparkSession)}/model"
    estimator.fit(hashing_tf.transform(training_df)).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    probability = vector_to_array("probability")[1]
    return model.transform(hashing_tf.transform(scoring_df)).select(
        "review_id", "label", probability.alias(output_col)
    )
