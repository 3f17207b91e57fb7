"""Closed-form forecasts: status projection, capital run-off and survival until closure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import BATCH, CAPITAL, FINANCE_TYPE, OPEN_DATE
from loanloom.functions.months import months_on_book
from loanloom.functions.status import CLOSED, LIVE, STATE, in_state
from loanloom.operators.snapshots import account_timeline, next_batch_value
from loanloom.portfolio.movements import GONE, with_status_transitions
from loanloom.runtime.workspace import materialize


def _compute_transition_rates(records: DataFrame) -> DataFrame:
    """Compute pooled transition rates between states.

    Every state has a self-transition row, which holds its current count in ``accounts``.
    """
    from_status = F.col("from_status")
    has_transition = F.col("to_status").isNotNull()
    counts = with_status_transitions(records).groupBy(from_status, "to_status").count()
    gone_state = records.sparkSession.sql(
        f"SELECT '{GONE}' AS from_status, 0L AS count"
    )
    is_self_loop = F.col("state") == F.col("target")
    outflow = F.sum("moves").over(Window.partitionBy("state"))
    return (
        counts.unionByName(gone_state, allowMissingColumns=True)
        .withColumn(
            "target",
            F.explode(F.array_union(F.array(from_status), F.array("to_status"))),
        )
        .dropna(subset=["target"])
        .groupBy(from_status.alias("state"), "target")
        .agg(
            F.sum(F.when(F.col("target") == F.col("to_status"), F.col("count"))).alias(
                "moves"
            ),
            F.sum(F.when(~has_transition, F.col("count")))
            .cast("double")
            .alias("accounts"),
        )
        .fillna(0)
        .withColumn(
            "rate",
            F.coalesce(F.try_divide("moves", outflow), is_self_loop.cast("double")),
        )
    )


def project_statuses(records: DataFrame, steps: int = 12) -> DataFrame:
    """Project account counts per state for the next ``steps`` batches, assuming no new accounts.

    Each step is one join with the transition rates. A state's earlier counts are carried forward
    on its self-transition row, which keeps the query plan linear in the number of steps.
    """
    rates = materialize(_compute_transition_rates(records), "transition-rates")
    is_self_loop = F.col("state") == F.col("target")
    paths = rates.where(is_self_loop).select("state", F.array("accounts").alias("path"))
    inflow = F.sum(F.element_at("path", -1) * F.col("rate"))
    extended_path = F.array_append(F.max(F.when(is_self_loop, F.col("path"))), inflow)
    for _ in range(steps):
        joined = paths.join(rates, "state")
        paths = joined.groupBy(F.col("target").alias("state")).agg(
            extended_path.alias("path")
        )
    return (
        paths.select("state", F.posexplode("path").alias("step", "expected_accounts"))
        .where(F.col("step") > 0)
        .select("step", "state", "expected_accounts")
    )


def _has_variance(name: str) -> Column:
    return F.min(name) < F.max(name)


def fit_runoff(records: DataFrame) -> DataFrame:
    """Regress live loans' next-batch capital on their current capital (OLS), per finance type."""
    live_or_closed_capital = F.when(in_state(LIVE, CLOSED), F.col(CAPITAL))
    pairs = (
        account_timeline(records, FINANCE_TYPE, CAPITAL)
        .withColumn("next_capital", next_batch_value(live_or_closed_capital))
        .where(in_state(LIVE))
        .dropna(subset=[CAPITAL, "next_capital"])
    )
    x = F.col(CAPITAL).cast("double")
    y = F.col("next_capital").cast("double")
    slope = F.when(
        _has_variance(CAPITAL), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    )
    r_squared = F.try_divide(slope * F.covar_pop(x, y), F.var_pop(y))
    return pairs.groupBy(FINANCE_TYPE).agg(
        F.count("*").alias("pairs"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.when(_has_variance("next_capital"), r_squared).alias("r_squared"),
    )


def estimate_survival_curves(records: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival until closure, by finance type and months on book.

    A loan is at risk only in the months in which it was observed, so loans that entered the
    extract late (left truncation) or left it early (right censoring) do not bias the curve.
    """
    next_state = F.col("next_state")
    cumulative_window = Window.partitionBy(FINANCE_TYPE).orderBy("months_on_book")
    survival_rate = 1 - F.col("closures") / F.col("at_risk")
    return (
        account_timeline(records, FINANCE_TYPE, OPEN_DATE)
        .withColumn("next_state", next_batch_value(STATE))
        .where(
            in_state(LIVE)
            & (F.col(OPEN_DATE) <= F.col(BATCH))
            & next_state.isin(LIVE, CLOSED)
        )
        .groupBy(FINANCE_TYPE, months_on_book().alias("months_on_book"))
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(next_state == CLOSED).alias("closures"),
        )
        .withColumn("survival", F.product(survival_rate).over(cumulative_window))
    )
