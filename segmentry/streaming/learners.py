"""Streaming jobs that update learner features and segments as purchases arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.functions.dates import month_index
from segmentry.operators import purchases
from segmentry.operators.clustering import online
from segmentry.operators.clustering.codes import CategoryEncoder
from segmentry.operators.clustering.model import SegmentModel
from segmentry.operators.clustering.naming import with_segment_name
from segmentry.operators.clustering.scaling import FeatureScaler
from segmentry.operators.common.joins import LookupTable
from segmentry.operators.common.sizing import as_lookup, materialize
from segmentry.operators.features import cumulative_buyer_totals, feature_columns
from segmentry.plans.population import Population
from segmentry.sources.models import ModelStore
from segmentry.sources.schemas import ENROLLMENTS
from segmentry.sources.sorted_table import SortedTable
from segmentry.streaming.runner import AVAILABLE_NOW, TriggerSettings, StreamJob
from segmentry.streaming.state import running_buyer_totals


class _FeatureStream:
    """Streams running totals per buyer and converts each micro-batch of them into learner features."""

    def __init__(self, job: StreamJob) -> None:
        self._learners = job.tables.learners
        # The state has one slot per category and level, so pin the course catalogue to its first-run snapshot.
        courses_table = job.stored("courses")
        courses_table.create_if_missing(job.tables.courses)
        self._courses = courses_table.read()
        self.totals = running_buyer_totals(job.stream(ENROLLMENTS), self._courses)

    def features(self, batch_df: DataFrame) -> DataFrame:
        """Return age, gender, features and ``rows_seen`` for the registered learners in a micro-batch."""
        buyer_features = batch_df.select(
            "user_id", *feature_columns(self._courses), "rows_seen"
        )
        return self._learners.select("user_id", "age", "gender").join(
            as_lookup(buyer_features), "user_id"
        )


def stream_learner_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``features`` table, upserting only the learners with new purchases."""
    job = StreamJob(spark, data_dir, output_dir, "learner_features", trigger_settings)
    feature_stream = _FeatureStream(job)
    features_table = job.keyed("features", ["user_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_table.upsert(
            feature_stream.features(batch_df).drop("age", "gender"), batch_id
        )

    return job.run(feature_stream.totals, write_batch, features_table)


def stream_segment_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Update a learner's segment in the ``labels`` table whenever they make a purchase.

    The model is built from the current clusters on the first run and saved. Later runs load it unchanged.
    """
    job = StreamJob(spark, data_dir, output_dir, "segment_assignment", trigger_settings)
    model_store = ModelStore(spark, f"{job.folder}/model")
    if model_store.is_empty:
        population = Population(job.tables)
        model_store.save(population.model.named(population.profiles))
    model = model_store.load()
    feature_stream = _FeatureStream(job)
    labels_table = job.keyed("labels", ["user_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        labeled_df = with_segment_name(
            model.label(feature_stream.features(batch_df)), model.name_table(spark)
        )
        labels_table.upsert(
            labeled_df.select("user_id", "cluster_id", "segment_name", "distance"),
            batch_id,
        )

    return job.run(feature_stream.totals, write_batch, labels_table)


def stream_online_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
    k: int = 3,
    decay_factor: float = 0.5,
    months_per_step: int = 3,
) -> DataFrame:
    """Update ``k`` centroids with online k-means as purchases arrive, without retraining.

    One update step runs per ``months_per_step`` months of arrival time, regardless of file and batch boundaries.
    Each step updates the scaler and the nearest centroids with the features of that period's buyers as of that
    period, and multiplies the weight of earlier data by ``decay_factor``. The ``centres`` table records every
    step in unscaled feature units.

    Returns every registered buyer with a non-null age, labelled using their latest features and the final centroids.
    Labels are null until a period has had ``k`` distinct buyers, and for categorical values unseen on the first run.
    """
    job = StreamJob(spark, data_dir, output_dir, "online_segments", trigger_settings)
    learners = job.tables.learners.select("user_id", "age", "gender")
    courses = job.tables.courses
    encoder_table = job.stored("codes")
    centroids_table = job.stored("centres")
    features_table = job.keyed("features", ["user_id"])
    if encoder_table.version is None:
        encoder_table.replace(online.build_category_encoder(learners, courses).table)
    encoder = CategoryEncoder.from_table(encoder_table.read())

    def aggregate_by_period(df: DataFrame) -> DataFrame:
        period = F.floor(month_index(F.col("received_at")) / months_per_step)
        return purchases.aggregate_purchases_by_buyer(
            df.withColumn("period", period), by=["user_id", "period"]
        )

    aggregates_table = SortedTable(
        f"{job.folder}/tallies",
        aggregate_by_period(job.tables.arrivals.limit(0)),
        "user_id",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_aggregates = materialize(aggregate_by_period(batch_df))
        aggregates_table.append(batch_aggregates, batch_id)
        buyers = LookupTable.of(
            learners.join(
                batch_aggregates.groupBy("user_id").agg(F.min("period").alias("since")),
                "user_id",
            )
        )
        history = purchases.filter_to_buyers(
            aggregates_table.read_near(buyers.rows), buyers
        )
        totals = cumulative_buyer_totals(history, courses, "period")
        updated_totals = totals.join(buyers.rows, "user_id").filter("period >= since")
        snapshots = materialize(
            updated_totals.select(
                *learners.columns, "period", *feature_columns(courses)
            )
        )
        if not centroids_table.holds(batch_id):
            state = (
                None
                if centroids_table.version is None
                else online.OnlineKMeansState.latest(centroids_table.read())
            )
            centroids_table.append(
                online.build_history_table(
                    spark,
                    online.run_online_kmeans(
                        state, snapshots, encoder, k, decay_factor
                    ),
                ),
                batch_id,
            )
        is_latest = F.col("period") == F.max("period").over(
            Window.partitionBy("user_id")
        )
        flagged_df = purchases.repartition_by_buyer(snapshots).withColumn(
            "is_newest", is_latest
        )
        features_table.upsert(
            flagged_df.filter("is_newest").drop("is_newest"), batch_id
        )

    latest_features = job.run(job.stream(ENROLLMENTS), write_batch, features_table)
    state = online.OnlineKMeansState.latest(centroids_table.read())
    model = (
        state.model(encoder)
        if state
        else SegmentModel(FeatureScaler.fit(latest_features, encoder), centres={})
    )
    return model.label(latest_features).select("user_id", "cluster_id", "distance")
