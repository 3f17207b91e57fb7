"""Imputation of missing account types."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, CAPITAL, FINANCE_TYPE, TYPE_CODE
from loanloom.functions.months import months_to_expiry, term_months
from loanloom.functions.status import LIVE, in_state
from loanloom.models.features import as_categories, signed_log_bin, share_of_capital
from loanloom.operators.grouping import last_per_key
from loanloom.operators.snapshots import BATCH_NO, BATCHES_LEFT, account_timeline
from loanloom.runtime.workspace import materialize

_HASHED_FEATURES = 2048
_SMOOTHING = 0.01


def _build_features() -> dict[str, Column]:
    """Build age-invariant features, so a model trained on old loans generalises to new ones."""
    remaining_term_ratio = F.try_divide(months_to_expiry(), term_months())
    estimated_principal = F.try_divide(
        F.col(CAPITAL).cast("double"), remaining_term_ratio
    )
    return as_categories(
        {
            "finance": F.col(FINANCE_TYPE),
            "amount": signed_log_bin(estimated_principal, 2),
            "term": signed_log_bin(term_months(), 4),
            "interest": signed_log_bin(1_000 * share_of_capital(), 2),
        }
    )


def impute_account_types(records: DataFrame) -> DataFrame:
    """Predict a type for every account that was ever live, from its earliest live snapshot.

    A naive Bayes classifier is trained on the labelled accounts of the first batch (role "train").
    Later labelled accounts ("test") are a holdout set for estimating the accuracy of the
    predictions for unlabelled accounts ("missing").
    """
    features = _build_features()
    live_snapshots = account_timeline(
        records,
        F.col(TYPE_CODE).alias("known_type"),
        *(value.alias(name) for name, value in features.items()),
    ).where(in_state(LIVE))
    role = (
        F.when(F.col("known_type").isNull(), "missing")
        .when(F.col(BATCH_NO) == 0, "train")
        .otherwise("test")
    )
    candidates = live_snapshots.select(
        ACCOUNT, BATCH_NO, BATCHES_LEFT, "known_type", *features
    )
    first_snapshots = last_per_key(candidates, [ACCOUNT], [BATCHES_LEFT])
    accounts = materialize(
        first_snapshots.withColumn("role", role), "first-live-snapshots"
    )
    training = accounts.where(F.col("role") == "train")
    if training.isEmpty():
        predictions = accounts.withColumn("suggested_type", F.lit(None).cast("string"))
    else:
        predictions = _classify(training, accounts, list(features))
    return predictions.select(ACCOUNT, "role", "known_type", "suggested_type")


def _classify(
    training: DataFrame, accounts: DataFrame, feature_cols: list[str]
) -> DataFrame:
    indexer = StringIndexer(inputCol="known_type", outputCol="label").fit(training)
    stages = [
        FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=_HASHED_FEATURES
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="suggested_type", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(training)).transform(accounts)
