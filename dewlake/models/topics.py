"""Topic modelling of reviews with latent Dirichlet allocation, and each category's topic mixture."""

import numpy as np
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions.reviews import REVIEW_KEY
from dewlake.functions.text import words
from dewlake.layer import Layer
from dewlake.models import lda
from dewlake.plans.gold import get_categorized_products
from dewlake.schemas import DOUBLE, INT, LONG, TEXT, columns
from dewlake.session import run_concurrently, repartition_across_cores
from dewlake.sources.scratch import materialize
from dewlake.sources.tables import create_empty_df

TOPIC_MIX_SCHEMA = columns(
    category_id=LONG,
    category_name=TEXT,
    topic=INT,
    top_terms=TEXT,
    share=DOUBLE,
    product_count=LONG,
)
NUM_TOP_TERMS = 8


def review_topics(
    silver: Layer, topics: int = 10, num_features: int = 1 << 15
) -> DataFrame:
    """Return one row per category and topic, with the topic's top terms and its `share` of the category's review text.

    A single review is too short to show word co-occurrence, so a product's deduplicated reviews form one document.
    `product_count` is the number of products for which the topic is dominant. Reviewed products with no informative
    words are counted in a row whose topic is null.

    The vocabulary is not pruned. Words are hashed into `num_features` features, which bounds the document and model
    sizes, and words common to most products are down-weighted by their inverse document frequency.
    """
    reviews = silver.reviews.select(*REVIEW_KEY).distinct()
    review_words = reviews.withColumn(
        "word", F.explode_outer(F.array_distinct(words(F.col("review_text"))))
    )
    product_categories = get_categorized_products(silver).select(
        "product_id", "category_id"
    )
    word_counts = materialize(
        review_words.groupBy("product_id", "word")
        .count()
        .join(product_categories, "product_id")
    )
    if word_counts.isEmpty():
        return create_empty_df(word_counts.sparkSession, TOPIC_MIX_SCHEMA)
    # `HashingTF` hashes integers the same way as `F.hash`, so a word's feature index can be computed outside the model.
    word_counts = word_counts.withColumn(
        "term", F.when(F.col("word").isNotNull(), F.xxhash64("word"))
    )
    word_counts = word_counts.withColumn(
        "feature",
        F.when(F.col("word").isNotNull(), F.pmod(F.hash("term"), F.lit(num_features))),
    )

    documents = _build_product_documents(word_counts, num_features)
    model = lda.fit(documents, num_features, topics)
    mixtures = model.with_mix(documents)
    main_topic = F.expr("array_position(mix, array_max(mix)) - 1").alias("main")
    shares = (
        mixtures.select(
            "category_id",
            "weight",
            main_topic,
            F.posexplode_outer("mix").alias("topic", "part"),
        )
        .groupBy("category_id", "topic")
        .agg(
            F.expr("sum(part * weight) / sum(weight) AS share"),
            F.expr("count_if(main <=> topic) AS product_count"),
        )
    )
    category_shares = shares.join(
        silver.categories.withColumnRenamed("id", "category_id"), "category_id"
    )
    return category_shares.join(
        _build_topic_labels(model, word_counts), "topic", "left"
    ).select(*TOPIC_MIX_SCHEMA.names)


def _build_product_documents(word_counts: DataFrame, num_features: int) -> DataFrame:
    """Build each product's `terms` and TF-IDF `weights`. Counts are log-scaled so no product dominates several topics."""
    feature_counts = word_counts.groupBy("product_id", "category_id", "feature").agg(
        F.min("term").alias("term"), F.sum("count").alias("n")
    )
    repeated_terms = F.array_repeat("term", F.floor(1 + F.log2("n")).cast("int"))
    terms = F.array_compact(F.flatten(F.collect_list(repeated_terms))).alias("terms")
    product_terms = feature_counts.groupBy("product_id", "category_id").agg(
        terms, F.sum("n").alias("weight")
    )
    hashed = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=num_features
    ).transform(product_terms)
    hashed = repartition_across_cores(materialize(hashed.drop("terms")), "product_id")
    tfidf = IDF(inputCol="counts", outputCol="features").fit(hashed).transform(hashed)
    sparse_vector = F.unwrap_udt("features")
    vector_cols = sparse_vector["indices"].alias("terms"), sparse_vector[
        "values"
    ].alias("weights")
    return materialize(tfidf.select("category_id", "weight", *vector_cols))


def _build_topic_labels(model: lda.TopicModel, word_counts: DataFrame) -> DataFrame:
    """Build each topic's `top_terms` from its highest-weighted features, each shown as its most frequent word."""
    word_totals = word_counts.groupBy("feature", "word").agg(F.sum("count").alias("n"))
    vocabulary = word_totals.groupBy("feature").agg(
        F.max_by("word", F.struct("n", "word")).alias("word")
    )
    top_features = np.argsort(-model.topics.T, kind="stable")[:, :NUM_TOP_TERMS]
    ranked_rows = [
        (*index, int(feature)) for index, feature in np.ndenumerate(top_features)
    ]
    ranked_df = word_counts.sparkSession.createDataFrame(
        ranked_rows, "topic int, place int, feature int"
    )
    top_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        ranked_df.join(vocabulary, "feature")
        .groupBy("topic")
        .agg(F.array_join(top_words, ", ").alias("top_terms"))
    )
