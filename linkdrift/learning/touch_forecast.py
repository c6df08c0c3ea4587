"""Predicts which pages will be touched before the next snapshot."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    lead,
    lit,
    log2,
    when,
)

from linkdrift.operators.history import SnapshotCalendar, get_page_versions
from linkdrift.sources.scratch import Saved, materialize

log = logging.getLogger(__name__)

# One-hot encoded namespaces: article, talk, user, user talk, project, file, template, category.
NAMESPACES = (0, 1, 2, 3, 4, 6, 10, 14)
NUMERIC_FEATURES = ("age", "length", "links")
FEATURE_COLUMNS = (*NUMERIC_FEATURES, "namespace", "is_redirect")

DAYS_PER_MONTH = 30
REGULARIZATION = 0.001


def forecast_touches(staged_pages: DataFrame, staged_links: DataFrame) -> DataFrame:
    """Return each page's predicted `score` at the second-latest snapshot and its actual `touched` label.

    The model is trained only on changes between earlier snapshots.
    """
    calendar = SnapshotCalendar(staged_pages)
    forecast_date = lit(calendar.days[-2] if len(calendar.days) > 1 else None)
    examples = materialize(
        build_touch_examples(staged_pages, staged_links, calendar).filter(
            col("touched").isNotNull()
        )
    )
    score = fit_touch_model(examples.filter(col("dump_date") < forecast_date))
    return examples.filter(col("dump_date") == forecast_date).select(
        "page_id", score.alias("score"), "touched"
    )


def build_touch_examples(
    staged_pages: DataFrame, staged_links: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Build one example per snapshot and page, with its `FEATURE_COLUMNS` and a `touched` label.

    The label says whether the page was touched by the next snapshot, and is null if the page is missing from it.
    """
    dump_date = col("dump_date")
    touched_at = col("page_touched")
    page_window = Window.partitionBy("page_id").orderBy(dump_date)
    touched = when(
        lead(dump_date).over(page_window) == calendar.after(dump_date),
        lead(touched_at).over(page_window) > touched_at,
    )
    pages = get_page_versions(staged_pages, "page_len", "page_is_redirect")
    link_counts = staged_links.groupBy(
        col("pl_from").alias("page_id"), "dump_date"
    ).count()
    return pages.join(link_counts, ["page_id", "dump_date"], "left").select(
        "dump_date",
        "page_id",
        _log_bucket(datediff(dump_date, touched_at.cast("date"))).alias("age"),
        _log_bucket(col("page_len")).alias("length"),
        _log_bucket(col("count")).alias("links"),
        when(col("page_namespace").isin(*NAMESPACES), col("page_namespace")).alias(
            "namespace"
        ),
        col("page_is_redirect").eqNullSafe(1).alias("is_redirect"),
        touched.alias("touched"),
    )


def fit_touch_model(examples: DataFrame) -> Column:
    """Fit a logistic regression on `examples` and return it as a scoring expression over the feature columns.

    The features have low cardinality, so one aggregation reduces any number of examples to a bounded table
    of exact counts. The optimiser iterates over that table in a deterministic order. If either class is
    missing, the score falls back to a probability that decreases with page age.
    """
    example_counts = Saved(
        examples.groupBy(*FEATURE_COLUMNS, "touched").count(),
        touched=count_if("touched"),
    )
    if example_counts.metrics["touched"] in (0, example_counts.count):
        log.warning(
            "the earlier snapshots lack touched or untouched pages, so scores follow age alone, not a model"
        )
        return DAYS_PER_MONTH / (2 * DAYS_PER_MONTH + F.pow(2, col("age") / 2))
    sorted_counts = example_counts.rows.coalesce(1).sortWithinPartitions(
        *FEATURE_COLUMNS, "touched"
    )
    training_df = sorted_counts.select(
        array_to_vector(array(*_features())).alias("features"),
        col("touched").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, tol=1e-4
    ).fit(training_df)
    example_counts.discard()
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), _features())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _log_bucket(value: Column) -> Column:
    return floor(2 * log2(greatest(value, lit(0)) + 1.0))


def _features() -> list[Column]:
    namespace_indicators = [
        col("namespace").eqNullSafe(namespace) for namespace in NAMESPACES
    ]
    features = [
        *map(col, NUMERIC_FEATURES),
        col("age") * col("age"),
        col("is_redirect"),
        *namespace_indicators,
    ]
    return [feature.cast("double") for feature in features]
