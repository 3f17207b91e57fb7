"""Finding benchmark items in documents, also where their numbers, names or units were changed.

Both sides are reduced to templates, in which those values are typed placeholders. Hashes of
template windows are joined, windows that line up form a passage, and a passage counts only if its
slots are filled consistently. Only built-in functions are used.

The documents' windows are sifted as they are read, so that little but matches is shuffled. The
matching windows of a document are its *excerpt*. Each distinct excerpt meets the items once,
however many documents quote the same question or the instruction that all items begin with.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.columns import (
    DOC_KEY_COLUMNS,
    with_doc_key,
    text_or_empty,
    join_result_column,
)
from loanloom.llm.scratch import Scratch, broadcast_if_small, keep
from loanloom.llm.sieve import semi_join_on_hash

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\d+(?:[.,]\d+)*+"
# A template holds the hash of each ordinary word, and one of these for each slot.
_NUMBER, _UNIT, _NAME = 1, 2, 3

# English number words, and units of length, weight, volume, time and money.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)
_COUNTED_UNITS = (
    """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre gallon
    second minute hour day week month year cent dollar euro degree""".split()
)
_OTHER_UNITS = (
    "inch inches foot feet percent mm cm m km ft mph mg g kg oz lb lbs ml l".split()
)
_UNITS = [*_COUNTED_UNITS, *(f"{unit}s" for unit in _COUNTED_UNITS), *_OTHER_UNITS]


@dataclass(frozen=True)
class MatchConfig:
    """What counts as a leak. Tokens are words and numbers; case and punctuation are ignored.

    Attributes:
        window: The tokens in a row that must agree. A shorter item must agree as a whole.
        min_item_tokens: Items with fewer tokens are too common to be evidence.
        min_tokens: A document is contaminated if it holds this many tokens of one item,
        min_share: or this share of them.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_share: float = 0.7


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """For every row of ``docs``, the items of ``benchmark`` (``item_id``, ``text``) that it holds.

    The columns are ``doc_id``, ``contaminated``, ``item_ids``, ``n_leaked_tokens`` (of the item
    that is covered most) and ``n_changed_slots`` (0 for literal copies).

    Null and empty texts match nothing, on either side. Repeated rows each get their result, and
    repeated items count once. Null ids are kept as they are. Other columns are ignored.
    """
    leaks = _compute_leaks(docs, benchmark, matching)
    return (
        with_doc_key(docs)
        .join(leaks, DOC_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("n_leaked_tokens", F.lit(0)).alias("n_leaked_tokens"),
            F.coalesce("n_changed_slots", F.lit(0)).alias("n_changed_slots"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, with all their columns as they are."""
    rows, found = join_result_column(
        docs, _compute_leaks(docs, benchmark, matching), "n_leaked_tokens"
    )
    return rows.where(F.col(found).isNull()).drop(found)


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """One stored row per contaminated document."""
    with Scratch(docs.sparkSession, "benchmark-windows") as scratch:
        wanted = scratch.store(_item_windows(benchmark, matching))
        widths = [row.width for row in wanted.select("width").distinct().collect()]
        offered = _document_windows(docs, widths or [matching.window])
        excerpts = scratch.store(
            _build_excerpts(semi_join_on_hash(offered, wanted, "key"))
        )

        distinct = excerpts.select("excerpt", "windows").distinct()
        windows = distinct.select("excerpt", F.inline("windows"))
        passages = _consistent_passages(windows.join(broadcast_if_small(wanted), "key"))
        verdicts = scratch.store(_find_contaminated_excerpts(passages, matching))
        leaks = excerpts.select(*DOC_KEY_COLUMNS, "excerpt").join(verdicts, "excerpt")
        return keep(leaks.drop("excerpt"), "leaks")


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """The ``key`` of each window of each width, the tokens ``found`` in it and where they are."""
    sized = _build_templates(with_doc_key(docs)).withColumn(
        "width", F.explode(F.lit(widths))
    )
    return _explode_windows(sized).select(
        *DOC_KEY_COLUMNS,
        "key",
        F.col("start").alias("found_at"),
        F.col("values").alias("found"),
    )


def _build_excerpts(matches: DataFrame) -> DataFrame:
    """Each document's matching ``windows``, counted from the first, and their hash ``excerpt``."""
    windows = F.col("windows")

    def from_the_first(window: Column) -> Column:
        return window.withField("found_at", window["found_at"] - windows[0]["found_at"])

    return (
        matches.groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("found_at", "key", "found"))).alias(
                "windows"
            )
        )
        .withColumn("windows", F.transform(windows, from_the_first))
        .withColumn("excerpt", F.xxhash64(windows))
    )


def _build_templates(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its lower-case ``tokens`` and two ``readings`` of them as a template.

    Any capitalised word may be a name, and one reading takes it as such. The other keeps it as a
    word, so that a copy in another case is found too.
    """
    written = F.col("written")
    tokens = F.col("tokens")
    plain = F.col("plain")

    def coded(token: Column) -> Column:
        # Digits sort before all letters.
        is_number = (token < "A") | token.isin(_NUMBER_WORDS)
        slot = F.when(is_number, _NUMBER).when(token.isin(_UNITS), _UNIT)
        return slot.otherwise(F.xxhash64(token))

    def named(code: Column, at: Column) -> Column:
        return F.when((written[at] != tokens[at]) & ~_is_slot(code), _NAME).otherwise(
            code
        )

    return (
        rows.withColumn(
            "written", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("tokens", F.transform(written, lambda token: F.lower(token)))
        .withColumn("plain", F.transform(tokens, coded))
        .withColumn("readings", F.array(plain, F.transform(plain, named)))
        .drop("text", "written", "plain")
    )


def _is_slot(code: Column) -> Column:
    return code.between(_NUMBER, _NAME)


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Every run of ``width`` tokens in each reading: its ``codes``, ``key`` and ``values``."""
    start, width = F.col("start"), F.col("width")
    last = F.size("tokens") - width + 1
    codes = F.slice("reading", start, width)
    return (
        templates.withColumn("reading", F.explode_outer("readings"))
        .withColumn("start", F.explode(F.when(last > 0, F.sequence(F.lit(1), last))))
        .withColumns(
            {
                "codes": codes,
                "key": F.xxhash64(codes),
                "values": F.slice("tokens", start, width),
            }
        )
        .drop("readings", "reading", "tokens")
    )


def _item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """The windows of all items. One that is mostly slots says little, and is ``literal``."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    sized = (
        _build_templates(items.withColumn("item", F.xxhash64("item_id", "text")))
        .withColumn("item_tokens", F.size("tokens"))
        .where(F.col("item_tokens") >= matching.min_item_tokens)
        .withColumn("width", F.least("item_tokens", F.lit(matching.window)))
    )
    slots = F.size(F.filter("codes", _is_slot))
    return _explode_windows(sized).withColumn("literal", 3 * slots > 2 * F.col("width"))


def _consistent_passages(hits: DataFrame) -> DataFrame:
    """The item positions that each alignment of an item with a document covers.

    Wherever the item repeats a value the document must repeat its own, and two names of the item
    must stay two names. Where that fails, only the windows that were copied word for word count.
    """
    cell = F.col("cell")
    position = F.col("start") + F.col("step")
    slots = F.col("slots")
    names = F.filter(slots, lambda entry: entry["codes"] == _NAME)
    consistent = _all_distinct(slots["values"]) & _all_distinct(names["found"])
    changed = F.size(F.filter(slots, lambda entry: entry["values"] != entry["found"]))
    return (
        hits.withColumn("verbatim", F.col("values") == F.col("found"))
        .where(~F.col("literal") | F.col("verbatim"))
        .select(
            "*",
            F.posexplode(F.arrays_zip("codes", "values", "found")).alias(
                "step", "cell"
            ),
        )
        .groupBy(
            "excerpt",
            "item",
            "item_id",
            "item_tokens",
            F.col("found_at") - F.col("start"),
        )
        .agg(
            F.collect_set(position).alias("matched"),
            F.collect_set(F.when(F.col("verbatim"), position)).alias("copied"),
            F.collect_set(F.when(_is_slot(cell["codes"]), cell)).alias("slots"),
        )
        .withColumn(
            "positions", F.when(consistent, F.col("matched")).otherwise(F.col("copied"))
        )
        .withColumn("changed", F.when(consistent, changed).otherwise(0))
    )


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def _find_contaminated_excerpts(
    passages: DataFrame, matching: MatchConfig
) -> DataFrame:
    covered = F.col("covered")
    needed = F.least(
        F.lit(matching.min_tokens), matching.min_share * F.col("item_tokens")
    )
    return (
        passages.withColumn("position", F.explode("positions"))
        .groupBy("excerpt", "item", "item_id", "item_tokens")
        .agg(
            F.size(F.collect_set("position")).alias("covered"),
            F.max("changed").alias("changed"),
        )
        .where(covered >= needed)
        .groupBy("excerpt")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(covered).cast("bigint").alias("n_leaked_tokens"),
            F.max("changed").cast("bigint").alias("n_changed_slots"),
        )
    )
