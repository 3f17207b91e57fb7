"""Left joins that handle key skew on either side."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import quoted
from loanloom.functions.keys import key_hash
from loanloom.operators.skew import SALT_COUNT, HotKeys
from loanloom.runtime.session import run_together
from loanloom.runtime.sizes import fits_broadcast
from loanloom.runtime.workspace import materialize

_SALT = "_piece"
_RIGHT_SALT = "_right_piece"
_RIGHT_SALT_COUNT = "_right_pieces"
_SLOT = "_slot"
# Enough hash bits to sort one task's keys quickly. More bits would not compress in the shuffle.
_SLOT_MASK = (1 << 24) - 1
_STATE = "_state"
_KEY_LIST_BROADCAST_BYTES = 8 * 1024 * 1024


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int | None = None,
    unique: bool = False,
    salt: Sequence[str] = (),
) -> DataFrame:
    """Left join on ``keys``, returning the ``left`` columns, then the non-key ``right`` columns.

    ``right`` is broadcast only if it is within ``broadcast_limit`` bytes, by default the session's
    threshold. Otherwise both sides are eagerly sampled for hot keys, so pass inputs that are
    already filtered and cheap to read twice. ``unique`` declares that ``right`` has one row per key
    and needs no sampling. ``salt`` names left columns that vary within a hot key; without them,
    salting blocks predicate pushdown for downstream filters.
    """
    keys = list(keys)
    columns = [*left.columns, *(name for name in right.columns if name not in keys)]
    if fits_broadcast(right, broadcast_limit):
        return left.join(F.broadcast(right), keys, "left").selectExpr(
            *map(quoted, columns)
        )

    right = right.dropna(subset=keys)
    if unique:
        hot_left = HotKeys.find(left, keys)
        hot_right = HotKeys(keys)
    else:
        sampling_jobs = (partial(HotKeys.find, side, keys) for side in (left, right))
        hot_left, hot_right = run_together(left.sparkSession, sampling_jobs)
    join_fn = partial(_join_salting_left, hot=hot_left, salt=salt)
    joined = (
        _join_salting_both(left, right, hot_right, join_fn)
        if hot_right
        else join_fn(left, right)
    )
    return joined.selectExpr(*map(quoted, columns))


def _join_salting_left(
    left: DataFrame,
    right: DataFrame,
    hot: HotKeys,
    salt: Sequence[str],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join after salting each hot key's left rows and replicating its right rows per salt."""

    def with_salted_hash(df: DataFrame) -> DataFrame:
        salted_hash = key_hash(hot.keys).bitwiseAND(_SLOT_MASK).bitwiseXOR(F.col(_SALT))
        return df.withColumn(_SLOT, salted_hash).drop(_SALT)

    left = with_salted_hash(hot.scatter(left, _SALT, salt))
    right = with_salted_hash(hot.replicate(right, _SALT))
    return left.join(right, [_SLOT, *hot.keys, *also_on], "left")


def _join_salting_both(
    left: DataFrame, right: DataFrame, hot: HotKeys, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Join after also salting each hot key's right rows and replicating its left rows per salt.

    A left row whose key exists on the right matches under at least one salt value, so replicas
    whose salt has no right rows must be dropped rather than returned as unmatched.
    """
    keys = list(hot.keys)
    salt_counts = (
        hot.with_pieces(right.select(*keys)).where(F.col(SALT_COUNT) > 1).distinct()
    )
    salt_counts = materialize(
        salt_counts.withColumnRenamed(SALT_COUNT, _RIGHT_SALT_COUNT), "hot-keys"
    )
    if fits_broadcast(salt_counts, _KEY_LIST_BROADCAST_BYTES):
        left = left.join(F.broadcast(salt_counts), keys, "left")
    else:
        left = join_fn(left, salt_counts)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(_RIGHT_SALT_COUNT, F.lit(1)) - 1)
    )
    right = hot.scatter(right, _RIGHT_SALT).withColumn("_matched", F.lit(True))
    joined = join_fn(
        left.withColumn(_RIGHT_SALT, all_salts), right, also_on=[_RIGHT_SALT]
    )
    return joined.where(F.col("_matched") | F.col(_RIGHT_SALT_COUNT).isNull())


def asof_join(
    rows: DataFrame,
    states: DataFrame,
    key: str,
    row_date: str,
    state_date: str,
    one_row_per_day: bool = False,
) -> DataFrame:
    """Join each row to the latest state of its key effective on or before the row's date.

    ``states`` must have at most one row per key and day, which bounds the states per key. They
    are unioned with the rows and forward-filled, which avoids comparing each row with every state.
    ``one_row_per_day`` declares the same grain for ``rows`` and skips sampling them for hot keys.
    """
    state_columns = [name for name in states.columns if name != key]
    hot = HotKeys([key]) if one_row_per_day else HotKeys.find(rows, [key])
    changes = states.dropna(subset=[key, state_date]).select(
        key, F.col(state_date).alias(row_date), F.struct(*state_columns).alias(_STATE)
    )
    timeline = hot.scatter(rows, _SALT).unionByName(
        hot.replicate(changes, _SALT), allowMissingColumns=True
    )
    is_input_row = F.col(_STATE).isNull()
    fill_window = (
        Window.partitionBy(key_hash([key, _SALT]), key, _SALT)
        .orderBy(row_date, is_input_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_in_force", F.last(_STATE, ignorenulls=True).over(fill_window)
        )
        .where(is_input_row)
        .select(*rows.columns, "_in_force.*")
    )
