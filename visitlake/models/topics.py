"""Topic clustering for visit notes.

Notes are a sentence or two on one subject, so each is assigned a single topic, using k-means over
hashed, L2-normalised term vectors. Numbers are ignored, which makes most notes duplicates of many
others, and the model is fitted on the distinct term sets.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    col,
    collect_list,
    desc,
    explode,
    first,
    get,
    lit,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
)

from visitlake.functions.text import fold, words
from visitlake.models.clustering import fit_best_kmeans
from visitlake.operators.skew import skew_aware_join
from visitlake.scratch import materialize

HASH_BUCKETS = 1 << 14
LABEL_WORDS = 3
OTHER_TOPIC = "other"


def note_topics(appointments: DataFrame, topics: int = 12) -> DataFrame:
    """Assign a `topic_id` and a `topic` label to each appointment that has a note.

    Topics are labelled with their top terms and numbered from 1 in label order. A note that
    contains none of its nearest topic's top terms gets topic 0, 'other'.
    """
    stop_words = " ".join(StopWordsRemover.loadDefaultStopWords("english"))
    terms = array_except(words(col("notes")), split(lit(stop_words), " "))
    notes = appointments.filter(fold(col("notes")).isNotNull()).select(
        "appointment_id", array_join(sort_array(terms), " ").alias("wording")
    )
    text_counts = materialize(notes.groupBy("wording").count().orderBy("wording"))
    return (
        skew_aware_join(
            notes,
            _cluster_note_texts(text_counts, topics),
            "wording",
            spread_by="appointment_id",
        )
        .drop("wording")
        .fillna({"topic_id": 0, "topic": OTHER_TOPIC})
    )


def _cluster_note_texts(text_counts: DataFrame, topics: int) -> DataFrame:
    """Cluster the distinct note texts and return those that share a term with their topic label."""
    text_counts = text_counts.filter(col("wording") != "").withColumn(
        "terms", split("wording", " ")
    )
    if text_counts.isEmpty():
        return text_counts.select(
            "wording", lit(0).alias("topic_id"), lit(OTHER_TOPIC).alias("topic")
        )

    vectorizer = PipelineModel(
        [
            HashingTF(numFeatures=HASH_BUCKETS, inputCol="terms", outputCol="present"),
            Normalizer(inputCol="present", outputCol="features"),
        ]
    )
    vectors = vectorizer.transform(text_counts)
    model = fit_best_kmeans(vectors, topics)
    clustered = materialize(model.transform(vectors).drop("present", "features"))

    labels = _label_clusters(clustered)
    topic = get(
        lit([labels.get(cluster, "") for cluster in range(topics)]), "prediction"
    )
    topic_id = (
        array_position(lit(sorted({"", *labels.values()})), topic).cast("int") - 1
    )
    matched_texts = clustered.filter(arrays_overlap("terms", split(topic, ", ")))
    return matched_texts.select(
        "wording", topic_id.alias("topic_id"), topic.alias("topic")
    )


def _label_clusters(clustered: DataFrame) -> dict[int, str]:
    """Label each cluster with its top recurring terms, excluding any below half the top weight."""
    # Decimal sums are order-independent, which keeps ties deterministic across runs.
    term_weight = (1 / sqrt(size("terms"))).cast("decimal(10,9)") * col("count")
    rank_window = Window.partitionBy("prediction").orderBy(desc("weight"), "word")
    top_terms = (
        clustered.withColumn("share", term_weight)
        .withColumn("word", explode("terms"))
        .groupBy("prediction", "word")
        .agg(F.sum("share").alias("weight"), F.sum("count").alias("notes"))
        .filter(col("notes") > 1)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= LABEL_WORDS)
        .withColumn("top", first("weight").over(rank_window))
        .filter(2 * col("weight") >= col("top"))
    )
    sorted_terms = sort_array(collect_list(struct("rank", "word")))["word"]
    return dict(
        top_terms.groupBy("prediction").agg(array_join(sorted_terms, ", ")).collect()
    )
