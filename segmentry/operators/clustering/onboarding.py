"""Predict a new learner's cluster from their first few courses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.errors import InvalidDataError
from segmentry.functions.literals import array_literal
from segmentry.operators import purchases
from segmentry.operators.common.sizing import collect_bounded
from segmentry.operators.preferences import BUYER_KEY, gather_buyers

NUM_EARLY_COURSES = 3


def get_early_courses(
    learners: DataFrame, courses: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Return each registered learner's first dated catalogue courses (``early``) and earliest date (``joined_on``)."""
    course = F.struct("first_enrolled_on", "course_id", *purchases.COURSE_ATTRIBUTES)
    owned_courses = purchases.repartition_by_buyer(
        purchases.course_ownership(purchases.filter_valid_dates(enrollments)),
        enrollments,
    )
    return (
        gather_buyers(owned_courses, courses, "inner")
        .groupBy(*BUYER_KEY)
        .agg(
            F.min("first_enrolled_on").alias("joined_on"),
            F.slice(F.sort_array(F.collect_list(course)), 1, NUM_EARLY_COURSES).alias(
                "early"
            ),
        )
        .drop("buyer_hash")
        .join(learners, "user_id", "left_semi")
    )


def _early_course_features() -> Column:
    """Build feature tokens from the early courses' categories, category diversity and repeats, types and levels."""

    def make_token(prefix: str, *parts: Column) -> Column:
        return F.concat_ws("|", F.lit(prefix), *parts)

    early_courses = F.col("early")
    categories = early_courses["course_category"]
    diversity = F.array(
        F.size(early_courses), F.size(F.array_distinct(categories))
    ).cast("array<string>")
    category_repeats = F.zip_with(
        F.slice(categories, 2, NUM_EARLY_COURSES),
        categories,
        lambda current, previous: current == previous,
    )
    return F.concat(
        F.array(
            make_token("variety", diversity),
            make_token("stays", category_repeats.cast("array<string>")),
            make_token("types", F.sort_array(early_courses["course_type"])),
            make_token("levels", F.sort_array(early_courses["course_level"])),
        ),
        F.transform(
            early_courses,
            lambda course: make_token("category", course["course_category"]),
        ),
        F.transform(
            early_courses,
            lambda course: make_token(
                "kind", course["course_type"], course["course_level"]
            ),
        ),
        F.transform(
            early_courses,
            lambda course, index: make_token(
                "type", index.cast("string"), course["course_type"]
            ),
        ),
    )


@dataclass(frozen=True)
class OnboardingClassifier:
    """Multinomial logistic regression on early-course features. ``cluster_ids`` is sorted by descending frequency."""

    model: PipelineModel
    cluster_ids: list[int]

    @classmethod
    def fit(cls, examples: DataFrame) -> OnboardingClassifier:
        """Train on rows with ``early`` and ``cluster_id`` columns."""
        sizes = dict(
            collect_bounded(examples.groupBy("cluster_id").count(), "clusters")
        )
        if not sizes:
            raise InvalidDataError("There are no labelled learners to learn from.")
        cluster_ids = sorted(
            sizes, key=lambda cluster_id: (-sizes[cluster_id], cluster_id)
        )
        label = (
            F.array_position(array_literal(cluster_ids, "bigint"), F.col("cluster_id"))
            - 1
        )
        stages = [
            HashingTF(inputCol="traits", outputCol="features", numFeatures=4096),
            # Regularisation corresponds to a fixed prior, so it weakens as the training set grows.
            LogisticRegression(
                family="multinomial",
                maxIter=40,
                tol=1e-4,
                regParam=4.0 / sum(sizes.values()),
                standardization=False,
            ),
        ]
        training = examples.select(
            _early_course_features().alias("traits"),
            label.cast("double").alias("label"),
        )
        return cls(Pipeline(stages=stages).fit(training), cluster_ids)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_cluster_id`` and its probability, ``confidence``, to rows with an ``early`` column."""
        predicted = array_literal(self.cluster_ids, "bigint")[
            F.col("prediction").cast("int")
        ]
        return self.model.transform(
            df.withColumn("traits", _early_course_features())
        ).select(
            *df.columns,
            predicted.alias("predicted_cluster_id"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )
