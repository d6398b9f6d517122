"""Subject line models. Terms are hashed into a feature space that scales with the vocabulary size."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from mailtide.functions.text import segment, subject_words
from mailtide.functions.values import ratio
from mailtide.operators.joins import skew_join
from mailtide.plans.campaign_facts import filter_by_event_type
from mailtide.plans.models.fitting import DEFAULT_CUTOFF, build_kmeans, utc_midnight
from mailtide.plans.sends import count_campaign_opens, sends
from mailtide.schemas import DELIVERED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize

NO_TOPIC = -1

_FEWEST_SLOTS, _SLOTS_PER_WORD = 2**14, 4

# Style features of a subject line, mapped to the regex that detects each one.
_STYLE_PATTERNS = {
    "#tag": r"\{\{",
    "#symbol": r"\p{So}",
    "#question": r"\?",
    "#number": r"\d",
    "#capitals": r"\p{Lu}{4} ",
}

# Send count at which a campaign's sample weight is 0.5. The weight saturates at 1 because
# the open rate of a very large campaign is no more representative.
_HALF_WEIGHT_SENDS = 30

# Regularization strength: each coefficient is shrunk as if this many extra campaigns had shown no effect.
_PRIOR_CAMPAIGNS = 10


def _get_campaign_subjects(campaigns: DataFrame) -> DataFrame:
    return campaigns.groupBy("campaign_id").agg(F.min("subject").alias("subject"))


def _extract_terms(subject: Column) -> Column:
    style_terms = array(
        segment(subject),
        *[
            when(subject.rlike(pattern), name)
            for name, pattern in _STYLE_PATTERNS.items()
        ]
    )
    return concat(subject_words(subject), array_compact(style_terms))


def _choose_num_features(rows: DataFrame, terms: str) -> int:
    """Return a power of two with several hash buckets per distinct term, to limit collisions."""
    vocab_size = (
        rows.select(explode(terms).alias("term"))
        .agg(approx_count_distinct("term"))
        .first()[0]
    )
    return max(_FEWEST_SLOTS, 2 ** (_SLOTS_PER_WORD * vocab_size).bit_length())


def predict_subject_rate(
    events: DataFrame, campaigns: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the open rate from the subject alone for each campaign first delivered on or after `cutoff`.

    The model is a ridge regression trained on the word and style features of earlier campaigns' subjects.
    """
    labeled = materialize(
        count_campaign_opens(events)
        .join(_get_campaign_subjects(campaigns), "campaign_id")
        .withColumns(
            {
                "open_rate": ratio("opened_sends", "sends"),
                "terms": _extract_terms(col("subject")),
            }
        )
    )
    num_features = _choose_num_features(labeled, "terms")
    featurized = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    ).transform(labeled)
    is_before_cutoff = col("first_delivery") < utc_midnight(cutoff)
    training = featurized.filter(is_before_cutoff).withColumn(
        "weight", col("sends") / (col("sends") + _HALF_WEIGHT_SENDS)
    )
    holdout = featurized.filter(~is_before_cutoff)

    total_weight, label_mean, label_stddev = training.agg(
        F.sum("weight"), avg("open_rate"), stddev_pop("open_rate")
    ).first()
    if label_stddev:
        # Spark divides regParam by the standard deviation of the label.
        reg_param = _PRIOR_CAMPAIGNS * label_stddev / total_weight
        ridge = LinearRegression(
            labelCol="open_rate",
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        predictions = ridge.fit(training).transform(holdout)
    else:
        predictions = holdout.withColumn(
            "prediction", lit(0.5 if label_mean is None else label_mean)
        )
    clipped_rate = least(greatest("prediction", lit(0.0)), lit(1.0))
    return predictions.select(
        "campaign_id", "sends", "open_rate", clipped_rate.alias("predicted_rate")
    )


def assign_topics(
    campaigns: DataFrame, num_topics: int = 10, seeds: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Return each campaign's subject `words` and `topic_id`, using k-means on L2-normalized TF-IDF vectors.

    Word lists are deduplicated before clustering, so a heavily repeated automated subject neither
    slows training nor dominates the topics. Words with a document frequency of one get zero weight.
    Subjects without words get `NO_TOPIC`. A single initialization may merge two topics, so the
    model with the lowest training cost across `seeds` is used.
    """
    words = sort_array(subject_words(col("subject")))
    tokenized = materialize(
        _get_campaign_subjects(campaigns).select("campaign_id", words.alias("words"))
    )
    documents = materialize(
        tokenized.filter(size("words") > 0).select("words").distinct()
    )
    if documents.isEmpty():
        return tokenized.withColumn("topic_id", lit(NO_TOPIC))
    num_features = _choose_num_features(documents, "words")
    tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features
    ).transform(documents)
    tfidf = (
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2).fit(tf).transform(tf)
    )
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    models = (build_kmeans(num_topics, "topic_id", seed).fit(vectors) for seed in seeds)
    clustered = (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .select("words", "topic_id")
    )
    return skew_join(tokenized, clustered, "words", "left").fillna(
        {"topic_id": NO_TOPIC}
    )


def _label_topics(assignments: DataFrame, num_top_words: int) -> DataFrame:
    """Return each topic's `top_words`: those that are frequent in the topic and rare in the others."""
    word_counts = (
        assignments.select("topic_id", explode("words").alias("word"))
        .groupBy("topic_id", "word")
        .count()
    )
    share_in_topic = col("count") / F.sum("count").over(Window.partitionBy("word"))
    relevance_score = col("count") * share_in_topic**2
    word_rank = row_number().over(
        Window.partitionBy("topic_id").orderBy(desc("telling"), "word")
    )
    return (
        word_counts.withColumn("telling", relevance_score)
        .withColumn("place", word_rank)
        .filter(col("place") <= num_top_words)
        .groupBy("topic_id")
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "word")))["word"], ", "
            ).alias("top_words")
        )
    )


def discover_subject_topics(
    events: DataFrame,
    campaigns: DataFrame,
    num_topics: int = 10,
    num_top_words: int = 5,
) -> DataFrame:
    """Cluster subjects into topics and return each topic's top words, campaign count, reach and open metrics."""
    assignments = materialize(assign_topics(campaigns, num_topics))
    send_outcomes = sends(filter_by_event_type(events, DELIVERED, OPENED)).select(
        "contact_id", "campaign_id", "opened"
    )
    topic_engagement = (
        skew_join(
            send_outcomes,
            assignments.select("campaign_id", "topic_id"),
            "campaign_id",
            keys_like=events,
        )
        .groupBy("topic_id", "contact_id")
        .agg(count("*").alias("sends"), count_if("opened").alias("opened_sends"))
        .groupBy("topic_id")
        .agg(
            count("*").alias("contacts_reached"),
            count_if(col("opened_sends") > 0).alias("contacts_opened"),
            F.sum("sends").alias("sends"),
            F.sum("opened_sends").alias("opened_sends"),
        )
    )
    topic_sizes = assignments.groupBy("topic_id").agg(
        count("*").alias("campaign_count")
    )
    return (
        _label_topics(assignments, num_top_words)
        .join(topic_sizes, "topic_id", "right")
        .join(topic_engagement, "topic_id", "left")
        .fillna(0)
        .withColumn("open_rate", ratio("opened_sends", "sends"))
    )


def run_predict_subject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict a campaign's open rate from its subject line."""
    dataset = Dataset(spark, data_dir)
    return predict_subject_rate(dataset.events, dataset.campaigns)


def run_discover_subject_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subject lines into topics and report reach and opens per topic."""
    dataset = Dataset(spark, data_dir)
    return discover_subject_topics(dataset.events, dataset.campaigns)
