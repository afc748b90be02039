"""Predict a block's orphan risk from its propagation features, ahead of finalization."""

import logging
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, avg, col, count, lit, when

from slotlake.columns import DELAY, SENTRY, SLOT_KEY, SLOT_TIME
from slotlake.functions.clock import SLOT_MILLIS
from slotlake.operators.finality import with_finality
from slotlake.operators.grouping import aggregate_per_slot
from slotlake.operators.joins import salted_join
from slotlake.scope import BY_SLOT_TIME, FULL_SCOPE, Bound, Scope, to_position
from slotlake.session import materialize
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from slotlake.storage.files import Folder
from slotlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BLOCK_KEY = (*SLOT_KEY, "block_root")
FEATURES = ("first_delay", "mean_delay", "reach")
REGULARIZATION = 0.01


def build_propagation_features(observations: DataFrame) -> DataFrame:
    """Compute each block's minimum and mean arrival delay and its share of the slot's arrivals.

    That share, ``reach``, is normalized per slot so the model stays valid as sentries are added.
    """
    valid_rows = observations.filter(col("block_root") != "")
    arrivals = aggregate_per_slot(
        valid_rows, ["block_root", SENTRY], F.min(DELAY).alias(DELAY)
    )
    blocks = aggregate_per_slot(
        arrivals,
        ["block_root"],
        F.min(DELAY).alias("first_seen_ms"),
        F.min(_scale_delay(DELAY)).alias("first_delay"),
        avg(_scale_delay(DELAY)).alias("mean_delay"),
        count("*").alias("witnesses"),
    )
    slot_totals = blocks.groupBy(*SLOT_KEY).agg(
        F.sum("witnesses").alias("slot_witnesses")
    )
    reach = col("witnesses") / col("slot_witnesses")
    return salted_join(blocks, slot_totals, SLOT_KEY, ["block_root"]).withColumn(
        "reach", reach
    )


def with_labels_and_split(
    blocks: DataFrame, finalized: DataFrame, test_from: Bound
) -> DataFrame:
    """Add the ``orphaned`` label (null until finality) and a time-based train/test ``split``."""
    canonical = finalized.groupBy(*BLOCK_KEY).agg(lit(True).alias("kept"))
    orphaned = when(col("kept"), False).when(col("decided"), True)
    split = (
        when(orphaned.isNull(), "unsettled")
        .when(col(SLOT_TIME) < BY_SLOT_TIME.value(to_position(test_from)), "train")
        .otherwise("test")
    )
    blocks_with_finality = with_finality(
        blocks.join(canonical, list(BLOCK_KEY), "left"), finalized
    )
    return blocks_with_finality.withColumns({"orphaned": orphaned, "split": split})


def fit(training: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression whose mean risk on the training set matches its orphan rate."""
    labelled = _with_feature_vector(training).withColumn(
        "label", col("orphaned").cast("double")
    )
    return LogisticRegression(family="binomial", regParam=REGULARIZATION).fit(labelled)


def with_risk_score(blocks: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted ``risk`` to the output of :func:`build_propagation_features`."""
    scored = model.transform(_with_feature_vector(blocks))
    return scored.select(
        *blocks.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def save_model(model: LogisticRegressionModel, warehouse: Warehouse) -> None:
    """Save the model as a new version, retaining older versions to explain past scores."""
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    model.save((_model_folder(warehouse) / version).path)


def load_model(warehouse: Warehouse) -> LogisticRegressionModel:
    """Load the latest fully written model version."""
    folder = _model_folder(warehouse)
    versions = [path.split("/")[0] for path in folder.find("*/data/*.parquet")]
    if not versions:
        raise FileNotFoundError(f"no model is stored in {folder.path}")
    return LogisticRegressionModel.load((folder / max(versions)).path)


def score_blocks(
    sources: Sources, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Score the blocks in ``scope`` with the saved model. Does not require finalized data."""
    features = build_propagation_features(sources.read(feeds.BLOCK_SIGHTINGS, scope))
    return with_risk_score(features, load_model(warehouse)).select(
        *BLOCK_KEY, "first_seen_ms", "risk"
    )


def orphan_risk_model(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    test_from: Bound = "2025-01-01",
) -> DataFrame:
    """Train on labelled blocks from before ``test_from``, save the model, and score every block.

    Later blocks are held out, so the result also shows how the model performs on unseen data.
    """
    sources = Sources(spark, source_dir)
    features = build_propagation_features(sources.read(feeds.BLOCK_SIGHTINGS))
    output_cols = (*BLOCK_KEY, "first_seen_ms", "orphaned", "split")
    labelled = with_labels_and_split(
        features, sources.read(feeds.FINALIZED_BLOCKS), test_from
    )
    blocks = materialize(labelled.select(*output_cols, *FEATURES))

    training = blocks.filter(col("split") == "train")
    if training.isEmpty():
        log.warning(
            "no block was decided before %s; every risk is even odds", test_from
        )
        return blocks.select(*output_cols, lit(0.5).alias("risk"))
    model = fit(training)
    save_model(model, Warehouse(spark, warehouse_dir))
    return with_risk_score(blocks, model).select(*output_cols, "risk")


def _scale_delay(delay_col: str) -> Column:
    """Convert the delay to slots and apply asinh, so it grows logarithmically beyond one slot."""
    return asinh(col(delay_col) / SLOT_MILLIS)


def _with_feature_vector(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("features", array_to_vector(array(*FEATURES)))


def _model_folder(warehouse: Warehouse) -> Folder:
    return warehouse.folder / "models" / "orphan_risk"
