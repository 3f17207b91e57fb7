"""URL allow and block rules, applied as one expression (short lists) or by joins (any size).

A rule matches its host and all subdomains when the URL's path starts with the rule's path. The
longest matching rule takes precedence.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.errors import InputError
from loanloom.llm.scratch import Scratch
from loanloom.operators.joins import left_join

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


# A list of rules, or a DataFrame with verdict, host and path columns.
Rules = Sequence[Rule] | DataFrame


def url_or_empty() -> Column:
    """Return the ``url`` column with nulls replaced by the empty string."""
    return F.coalesce("url", F.lit(""))


def apply_rules(pages: DataFrame, rules: Rules, scratch: Scratch) -> DataFrame:
    """Materialise each row's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``ruling``.

    ``row`` is a unique row id. Ties on rule length go to the first rule in a list, or to a block
    rule in a table. In a table, a null path defaults to ``/`` and a null host matches nothing.
    """
    url = url_or_empty()
    urls = pages.select(
        "page_id",
        url.alias("url"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.monotonically_increasing_id().alias("row"),
    )
    if isinstance(rules, DataFrame):
        return scratch.store(_match_rule_table(scratch.store(urls), rules, scratch))
    return scratch.store(_match_rule_list(urls, rules))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())


def _match_rule_list(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise InputError(
            f"a rule must allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    match_exprs = [
        F.when(
            dotted_host.endswith(_ascii_lower(F.lit(f".{rule.host}")))
            & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    return urls.withColumns({"rule": best_match[0], "ruling": best_match[1]})


def _match_rule_table(urls: DataFrame, rules: DataFrame, scratch: Scratch) -> DataFrame:
    """Join URLs to rules on each candidate pair of host suffix and path prefix.

    A URL needs one lookup per distinct path length among its domain's rules, not one per rule.
    """
    join_keys = ["domain", "prefix"]
    rules = rules.select(
        _ascii_lower(F.col("host")), F.coalesce("path", F.lit("/")), "verdict"
    )
    rules = scratch.store(
        rules.toDF(*join_keys, "ruling").dropna(subset=join_keys).distinct()
    )
    if invalid_rule := rules.where(
        ~F.coalesce(F.col("ruling").isin(ALLOW, BLOCK), F.lit(False))
    ).first():
        raise InputError(f"a rule must allow or block, not {invalid_rule.ruling}")
    max_depth = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    # "block" sorts after "allow", so max selects the stricter verdict.
    verdicts = rules.groupBy(*join_keys).agg(F.max("ruling").alias("ruling"))

    depths = F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth)))
    domains = urls.withColumn("depth", F.explode(depths)).select(
        "row", "path", F.expr("substring_index(host, '.', -depth)").alias("domain")
    )
    candidates = scratch.store(
        left_join(
            domains,
            scratch.store(prefix_lengths),
            ["domain"],
            unique=True,
            salt=["row"],
        )
        .withColumn("length", F.explode("lengths"))
        .where(F.col("length") <= F.length("path"))
        .select("row", "domain", F.left("path", "length").alias("prefix"))
    )
    rule_name = F.concat(*join_keys)
    best_matches = (
        left_join(
            candidates, scratch.store(verdicts), join_keys, unique=True, salt=["row"]
        )
        .dropna(subset=["ruling"])
        .groupBy("row")
        .agg(
            F.max(
                F.struct(F.length(rule_name), "ruling", rule_name.alias("rule"))
            ).alias("best")
        )
    )
    return urls.join(
        best_matches.select("row", "best.rule", "best.ruling"), "row", "left"
    )


def _count_host_labels(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1
