"""URL classification by rules, falling back to character language models for unmatched URLs.

Two variable-order Markov models with Witten-Bell smoothing are trained, one on the URLs the rules
allow and one on those they block. A URL's score is its per-character log-likelihood ratio,
calibrated to a probability on held-out URLs. Only built-in functions are used and nothing is
grouped by host, so host skew adds no cost.
"""

import math
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.scratch import Scratch, broadcast_if_small, keep
from loanloom.llm.url_rules import ALLOW, BLOCK, Rules, apply_rules, url_or_empty
from loanloom.operators.joins import left_join

# Model alphabet: letters, these symbols, 0 for any digit, * for anything else, and an end marker.
_URL_SYMBOLS = "./:?&=#_%~-"
_START, _END = "^", "$"
_ALPHABET_SIZE = len(ascii_lowercase) + len(_URL_SYMBOLS) + 3
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


def classify_urls(
    pages: DataFrame, rules: Rules, order: int = 4, block_threshold: float = 0.5
) -> DataFrame:
    """Allow or block each row of ``page_id`` and ``url``, using a list or table of ``rules``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (as selected by ``apply_rules``),
    ``verdict``, ``log_ratio`` and ``block_probability``. A URL that matches no rule is blocked if
    its probability exceeds ``block_threshold``. ``order`` is the maximum context length.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. Unless
    the rules yield training examples of both verdicts, the probability is null and unmatched URLs
    are allowed. Null and duplicate ids are preserved. Other columns are ignored.
    """
    return _compute_verdicts(pages, rules, order, block_threshold).drop("address")


def drop_blocked(
    pages: DataFrame, rules: Rules, order: int = 4, block_threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with all columns unchanged."""
    blocked = _compute_verdicts(pages, rules, order, block_threshold).where(
        F.col("verdict") == BLOCK
    )
    blocked = keep(blocked.select("address", "verdict").distinct(), "blocked-urls")
    keyed_pages = pages.select(
        F.xxhash64(url_or_empty()).alias("address"), F.struct("*").alias("page")
    )
    joined = left_join(keyed_pages, blocked, ["address"], unique=True)
    return joined.where(F.col("verdict").isNull()).select("page.*")


def _compute_verdicts(
    pages: DataFrame, rules: Rules, order: int, block_threshold: float
) -> DataFrame:
    """Compute the output of ``classify_urls``, plus each URL's hash as ``address``."""
    with Scratch(pages.sparkSession, "url-models") as scratch:
        urls = apply_rules(pages, rules, scratch).withColumns(
            {
                "calibrates": F.crc32("url") % _CALIBRATION_FOLDS == 0,
                "address": F.xxhash64("url"),
            }
        )
        ngrams = urls.select(
            "row", "ruling", "calibrates", _explode_ngrams(order).alias("gram")
        )
        counts = scratch.store(_count_ngrams(ngrams))
        ratios = broadcast_if_small(scratch.store(_compute_log_ratios(counts, order)))
        mean_ratios = (
            ngrams.join(ratios, "gram")
            .groupBy("row")
            .agg(F.avg("ratio").alias("log_ratio"))
        )
        scored = keep(urls.drop("url").join(mean_ratios, "row"), "url-scores")
    probability = _calibrated_probability(scored)
    model_verdict = F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruling", model_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
        "address",
    )


def _explode_ngrams(order: int) -> Column:
    """Explode the URL into n-grams: each character and the end marker, with its left context."""
    normalised = F.regexp_replace(
        F.regexp_replace(F.lower("url"), r"\d", "0"), f"[^a-z0{_URL_SYMBOLS}]", "*"
    )
    # Cast to binary so that substring can index directly instead of scanning from the start.
    padded = F.concat(F.lit(_START * order), normalised, F.lit(_END)).cast("binary")

    def extract_ngrams(url_bytes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(url_bytes) - order)
        return F.transform(
            starts, lambda start: F.substring(url_bytes, start, order + 1)
        )

    return F.explode(F.transform(F.array(padded), extract_ngrams)[0])


def _count_ngrams(ngrams: DataFrame) -> DataFrame:
    """For every n-gram in any URL, count its occurrences in the training URLs of each verdict."""
    counts = [
        F.count_if((F.col("ruling") == verdict) & ~F.col("calibrates")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    return ngrams.groupBy("gram").agg(*counts)


def _compute_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character."""
    suffixes = counts.withColumn(
        "size", F.explode(F.lit(list(range(1, order + 2))))
    ).withColumn("tail", F.substring("gram", -F.col("size"), F.col("size")))
    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy(F.substring("tail", 1, F.length("tail") - 1))

    def build_stats(verdict: str) -> Column:
        return F.struct(
            F.col(verdict).alias("seen"),
            F.sum(verdict).over(context_window).alias("total"),
            F.count_if(F.col(verdict) > 0).over(context_window).alias("kinds"),
        ).alias(verdict)

    def interpolate(lower_order: Column, stats: Column) -> Column:
        smoothed = (stats["seen"] + stats["kinds"] * lower_order) / (
            stats["total"] + stats["kinds"]
        )
        return F.when(stats["total"] > 0, smoothed).otherwise(lower_order)

    def estimate_probability(verdict: str) -> Column:
        return F.aggregate(
            F.col("levels")[verdict], F.lit(1 / _ALPHABET_SIZE), interpolate
        )

    suffix_stats = (
        suffixes.groupBy("tail")
        .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
        .select("tail", build_stats(ALLOW), build_stats(BLOCK))
    )
    return (
        suffixes.select("gram", "size", "tail")
        .join(suffix_stats, "tail")
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", ALLOW, BLOCK))).alias("levels")
        )
        .select(
            "gram",
            F.log(estimate_probability(BLOCK) / estimate_probability(ALLOW)).alias(
                "ratio"
            ),
        )
    )


def _calibrated_probability(scored: DataFrame) -> Column:
    """Return the block probability from two equal-variance Gaussians fitted to held-out ratios.

    With too few held-out URLs to separate the classes, the log ratio is used as the log odds.
    """
    log_ratio = F.col("log_ratio")
    summary = (
        scored.dropna(subset=["ruling"])
        .groupBy("ruling", "calibrates")
        .agg(
            F.count("*").alias("n"),
            F.avg(log_ratio).alias("mean"),
            F.var_pop(log_ratio).alias("spread"),
        )
    )
    stats = {(row.ruling, row.calibrates): row for row in summary.collect()}
    if (ALLOW, False) not in stats or (BLOCK, False) not in stats:
        return F.lit(None).cast("double")
    allowed = stats.get((ALLOW, True))
    blocked = stats.get((BLOCK, True))
    log_odds = log_ratio
    if allowed and blocked and blocked.mean > allowed.mean:
        variance = (allowed.n * allowed.spread + blocked.n * blocked.spread) / (
            allowed.n + blocked.n
        )
        slope = (blocked.mean - allowed.mean) / max(variance, _MIN_VARIANCE)
        log_odds = slope * (log_ratio - (allowed.mean + blocked.mean) / 2) + math.log(
            blocked.n / allowed.n
        )
    return 1 / (1 + F.exp(-log_odds))
