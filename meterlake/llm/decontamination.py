"""Finding benchmark items in documents, also where their numbers, names or units were changed.

Every text is read in two ways. The *verbatim* reading is its tokens without regard to case. In the
*template* reading each number, name or unit, even one of several words, is a typed placeholder.
Windows of both are joined by hash. Template matches that line up are then checked slot by slot: a
true variant replaces one value by one other value throughout, while a text that merely has the same
phrasing doesn't.

A document's window meets a bounded number of items. Items that read alike are indexed once, windows
of little but placeholders are left to the verbatim reading, and a prompt that many items share is
no evidence for any of them.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.bloom import filter_maybe_present
from meterlake.llm.corpus import row_key, stored, text_or_empty, exclude_documents
from meterlake.operators.joins import fits_broadcast, join_lookup

# Unit symbols always count as units; unit words only count after a number.
_UNIT_SIGNS = "%$€£¥°"
_UNIT_WORDS = """mm cm m km inch inches ft foot feet yards? miles?
    (?:milli|centi|kilo)?met(?:er|re)s? mg g kg (?:milli|kilo)?grams? tons? oz ounces? lbs? pounds?
    ml l lit(?:er|re)s? gallons? cups? s seconds? min minutes? h hours? days? weeks? months? years?
    mph kph degrees? percent cents? dollars? euros?""".split()
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion trillion dozen""".split()
)
# Words that are capitalized at the start of a sentence and must not be treated as names.
_SENTENCE_STARTERS = """An The If In On At It He She We They You This That There Then Each Every After Before
    Later Now How What When Where Which Who Why Is Are Do Does Did Find""".split()
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿" r"\x{20000}-\x{323AF}"

_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
# A three-letter lookahead rejects most other words much faster than trying each number word.
_NUMBER_START = "".join(
    f"[{''.join(sorted({word[i] for word in _NUMBER_WORDS}))}]" for i in range(3)
)
_NUMBER_WORD = rf"(?i:(?={_NUMBER_START})(?:{'|'.join(_NUMBER_WORDS)}))(?!{_LETTER})"
_NAME_WORD = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(_SENTENCE_STARTERS)})(?!{_LETTER})){_LETTER}++"
_NUMBER_PHRASE = (
    rf"(?:\p{{N}}++(?:[.,:]\p{{N}}++)*+|{_NUMBER_WORD})"
    rf"(?:(?:(?<=(?i:hundred|thousand)) (?i:and))?[ -]{_NUMBER_WORD})*+"
)
# Try the most common case, a lowercase word, first.
_PHRASE = (
    rf"(?! )(?:(?!{_NUMBER_WORD})[a-z]++{_LETTER}*+|{_NUMBER_PHRASE}"
    rf"|{_NAME_WORD}(?:[ -]{_NAME_WORD})*+|{_LETTER}++|[\p{{L}}\p{{M}}{_UNIT_SIGNS}])"
)
# Applied in order to a string in which every phrase has a leading and a trailing tab.
_SLOT_PATTERNS = {
    "<number>": rf"\t(?:\p{{N}}|{_NUMBER_WORD})[^\t]*+",
    "<unit>": rf"\t(?:[{_UNIT_SIGNS}]|(?<=<number>\t)(?i:{'|'.join(_UNIT_WORDS)})(?=\t))",
    "<name>": rf"\t{_NAME_WORD}[^\t]*+",
}
# Sentinel width that matches an entire text, provided it is no longer than one window.
_WHOLE_TEXT_WIDTH = 0


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    A window spans ``window`` tokens, or the whole item if it is shorter. An item whose tokens total
    fewer than ``min_bytes`` UTF-8 bytes could occur in any text by chance, so it must match the
    entire document. A template window needs at least ``min_literals`` non-placeholder tokens. An
    item matches when the matching windows of one representation cover ``min_tokens`` of its tokens
    or ``min_share`` of them. Up to ``max_conflict_share`` of a match's slots may conflict, because
    an item can coincidentally use the same value for two different things.

    A window shared by more than ``max_sharing`` distinct items is treated as prompt text. It is
    excluded from both matched and required tokens, unless the item has no other windows.
    """

    window: int = 8
    min_bytes: int = 12
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.75
    max_conflict_share: float = 0.2
    max_sharing: int = 20


def extract_phrases(text: Column) -> Column:
    """Split text into complete numbers and names, other words, and unit symbols.

    Punctuation and whitespace are dropped. In scripts without spaces, each character is a word.
    """
    return F.regexp_extract_all(text, F.lit(_PHRASE), 0)


def to_verbatim_tokens(phrases: Column) -> Column:
    """Return the verbatim tokens. Uppercasing normalizes more spellings than lowercasing does."""
    joined = F.replace(F.array_join(phrases, " "), F.lit("-"), F.lit(" "))
    return F.array_remove(F.split(F.upper(joined), " "), "")


def to_template_tokens(phrases: Column) -> Column:
    """Return lowercase phrases with values replaced by ``<number>``, ``<unit>`` or ``<name>``."""
    joined = F.concat(F.lit("\t"), F.array_join(phrases, "\t"), F.lit("\t"))
    for placeholder, pattern in _SLOT_PATTERNS.items():
        joined = F.regexp_replace(joined, pattern, f"\t{placeholder}")
    return F.array_remove(F.split(F.lower(joined), "\t"), "")


def _hash_tokens(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _explode_windows(
    texts: DataFrame, widths: Collection[int], config: MatchConfig
) -> DataFrame:
    """Explode ``hashes`` into one row per sliding window, adding ``start`` and the ``window`` hash.

    Each row's ``width`` must be one of ``widths``.
    """
    width = F.col("width")
    num_tokens = F.size("hashes")

    def hash_window(length: int) -> Column:
        tokens = [F.get("hashes", F.col("start") + offset) for offset in range(length)]
        return F.xxhash64(
            "reworded",
            "width",
            *(tokens if length != _WHOLE_TEXT_WIDTH else ["hashes"]),
        )

    last_start = F.when(width != _WHOLE_TEXT_WIDTH, num_tokens - width).when(
        num_tokens.between(1, config.window), 0
    )
    starts = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    window_hash = F.coalesce(
        *(F.when(width == w, hash_window(w)) for w in sorted(widths)[::-1])
    )
    return texts.withColumn("start", starts).withColumn("window", window_hash)


def _build_item_representations(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per distinct representation, keyed by the ``item`` with the smallest id.

    Templates are duplicates only if they also repeat values in the same slots. A slot's ``old``
    value is therefore encoded as the position of that value's first occurrence.
    """
    item_id = F.col("item_id").cast("long")
    text = text_or_empty()
    item_key = F.struct(item_id.alias("item_id"), F.xxhash64(text).alias("content"))
    tokens = F.when(F.col("reworded"), to_template_tokens(F.col("phrases")))

    def build_slot(token: Column, index: Column) -> Column:
        first_position = F.array_position("values", F.get("values", index))
        return F.when(
            token.isin(*_SLOT_PATTERNS),
            F.struct(token.alias("kind"), first_position.alias("old")),
        )

    num_tokens = F.size("tokens")
    num_bytes = F.octet_length(F.array_join("tokens", ""))
    needs_full_match = (
        ~F.col("reworded")
        & (num_bytes < config.min_bytes)
        & (num_tokens <= config.window)
    )
    width = F.when(needs_full_match, _WHOLE_TEXT_WIDTH).otherwise(
        F.least(num_tokens, F.lit(config.window))
    )
    return (
        benchmark.select(item_key.alias("item"), extract_phrases(text).alias("phrases"))
        .withColumn("values", F.transform("phrases", lambda phrase: F.lower(phrase)))
        .withColumn("reworded", F.explode(F.lit([False, True])))
        .withColumn("tokens", tokens.otherwise(to_verbatim_tokens(F.col("phrases"))))
        .groupBy("reworded", "tokens", F.transform("tokens", build_slot).alias("slots"))
        .agg(F.min("item").alias("item"))
        .select(
            "item",
            "reworded",
            "slots",
            _hash_tokens(F.col("tokens")).alias("hashes"),
            width.alias("width"),
        )
    )


def index_benchmark(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Build an index with one row per informative window of each item representation.

    ``places`` and ``slots`` hold the token positions and slots that the window covers.
    ``item_tokens`` excludes tokens that are covered only by shared prompt windows.
    """
    start, slots = F.col("start"), F.col("slots")
    window_length = F.coalesce(
        F.nullif("width", F.lit(_WHOLE_TEXT_WIDTH)), F.size("hashes")
    )
    windows = _explode_windows(
        _build_item_representations(benchmark, config), range(config.window + 1), config
    )
    windows = windows.select(
        *("window", "item", "reworded", "width"),
        F.size("hashes").alias("length"),
        F.sequence(start, start + window_length - 1).alias("places"),
        F.slice(slots, start + 1, window_length).alias("slots"),
    )
    num_literals = F.size(slots) - F.size(F.array_compact(slots))
    is_informative = ~F.col("reworded") | (num_literals >= config.min_literals)
    windows = stored(windows.filter(is_informative), "item-windows")

    item_counts = windows.groupBy("window").agg(F.count_distinct("item").alias("items"))
    prompt_windows = stored(
        item_counts.filter(F.col("items") > config.max_sharing), "prompts"
    )
    entry = F.struct("window", "width", "places", "slots")
    per_item = (
        join_lookup(windows, prompt_windows, ["window"], "left", "items")
        .groupBy("item", "reworded", "length")
        .agg(
            F.collect_list(entry).alias("all"),
            F.collect_list(F.when(F.col("items").isNull(), entry)).alias("own"),
        )
        .withColumn(
            "own", F.when(F.size("own") > 0, F.col("own")).otherwise(F.col("all"))
        )
    )
    total_coverage, own_coverage = (
        F.size(F.array_distinct(F.flatten(f"{name}.places"))) for name in ("all", "own")
    )
    with_token_counts = per_item.withColumn(
        "item_tokens", F.col("length") - total_coverage + own_coverage
    )
    return with_token_counts.select("item", "reworded", "item_tokens", F.inline("own"))


def find_unindexed_items(benchmark: DataFrame) -> DataFrame:
    """Return items that can never match because they contain no word, number or unit symbol."""
    return benchmark.filter(F.size(extract_phrases(text_or_empty())) == 0)


def _find_candidate_windows(
    docs: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the document windows that are likely to be in the index, scanning the texts once.

    Exploded windows are many times larger than their documents, so they are filtered before any
    shuffle: by a broadcast semi join or, if the index windows are too large to broadcast, by a
    Bloom filter. Only template windows need their ``start`` and phrases (``found``); repeated
    verbatim windows are deduplicated.
    """
    reworded = F.col("reworded")
    window_types = index.select("reworded", "width").distinct().collect() or [
        (False, config.window)
    ]
    type_structs = (
        F.struct(F.lit(r).alias("reworded"), F.lit(w).alias("width"))
        for r, w in window_types
    )
    representations = (
        docs.select(
            row_key().alias("row_key"),
            extract_phrases(text_or_empty()).alias("phrases"),
        )
        .withColumn("verbatim", _hash_tokens(to_verbatim_tokens(F.col("phrases"))))
        .withColumn("template", _hash_tokens(to_template_tokens(F.col("phrases"))))
        .select("*", F.inline(F.array(*type_structs)))
        .withColumn(
            "hashes", F.when(reworded, F.col("template")).otherwise(F.col("verbatim"))
        )
    )
    windows = _explode_windows(
        representations, {width for _, width in window_types}, config
    ).select(
        "row_key",
        "window",
        F.when(reworded, F.col("start")).alias("start"),
        F.when(reworded, F.slice("phrases", F.col("start") + 1, F.col("width"))).alias(
            "found"
        ),
    )
    index_windows = index.select("window")
    if fits_broadcast(index_windows):
        return windows.join(
            F.broadcast(index_windows), "window", "left_semi"
        ).distinct()
    return filter_maybe_present(windows, index_windows, "window").distinct()


def _slots_are_consistent(slots: Column, config: MatchConfig) -> Column:
    """Check that each item value maps to one document value and distinct names stay distinct.

    Conflicts are tolerated up to ``max_conflict_share`` of the slots.
    """

    def count_distinct(slot_array: Column, *fields: str) -> Column:
        keys = F.transform(
            slot_array, lambda slot: F.concat_ws(" ", *(slot[name] for name in fields))
        )
        return F.size(F.array_distinct(keys))

    name_slots = F.filter(slots, lambda slot: slot["kind"] == "<name>")
    one_to_many = count_distinct(slots, "old", "new") - count_distinct(slots, "old")
    many_to_one = count_distinct(name_slots, "old", "new") - count_distinct(
        name_slots, "new"
    )
    return one_to_many + many_to_one <= config.max_conflict_share * count_distinct(
        slots, "place"
    )


def _align_matches(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Collect matched ``places`` per document, item and offset, dropping inconsistent alignments.

    Each group has at most one entry per item token, regardless of document length.
    """

    def fill_slot(slot: Column, index: Column) -> Column:
        position = F.get("places", index).alias("place")
        new_value = F.lower(F.get("found", index)).alias("new")
        item_fields = (slot[name].alias(name) for name in ("kind", "old"))
        return F.when(slot.isNotNull(), F.struct(position, *item_fields, new_value))

    offset = (F.col("start") - F.get("places", 0)).alias("shift")
    windows = matches.withColumn(
        "slots", F.array_compact(F.transform("slots", fill_slot))
    )
    aligned = windows.groupBy("row_key", "item", "reworded", "item_tokens", offset).agg(
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
        F.flatten(F.collect_set("slots")).alias("slots"),
    )
    return aligned.filter(_slots_are_consistent(F.col("slots"), config))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per distinct document and matched item, with its ``matched_tokens``.

    ``reworded`` is true if the item matched only as a template. Among items with identical
    representations, only the one with the smallest id is reported.
    """
    index = stored(index_benchmark(benchmark, config), "benchmark")
    windows = stored(_find_candidate_windows(docs, index, config), "windows")
    coverage = (
        _align_matches(join_lookup(windows, index, ["window"]), config)
        .withColumn("place", F.explode("places"))
        .groupBy("row_key", "item", "reworded", "item_tokens")
        .agg(F.size(F.collect_set("place")).alias("matched_tokens"))
    )
    required_tokens = F.least(
        F.lit(config.min_tokens), config.min_share * F.col("item_tokens")
    )
    preferred_match = F.min(
        F.struct("reworded", "item_tokens", "matched_tokens")
    ).alias("plainest")
    matches = coverage.filter(F.col("matched_tokens") >= required_tokens).groupBy(
        "row_key", "item"
    )
    return matches.agg(preferred_match).select(
        "row_key.doc_id", "item.item_id", "plainest.*", "row_key"
    )


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per input row with a ``contaminated`` flag, item count and best match.

    The best match is chosen by preferring verbatim matches, then the most matched tokens, then the
    smallest item id.

    Null text in a document or an item matches nothing; :func:`find_unindexed_items` lists such
    items. Long texts are not truncated. Duplicate items count once, and duplicate documents each
    get a row. An empty benchmark flags nothing, and empty ``docs`` returns no rows. Other columns
    are ignored, regardless of their names.
    """
    best_match = F.min(
        F.struct("reworded", -F.col("matched_tokens"), "item_id", "matched_tokens")
    )
    leaks = find_leaks(docs, benchmark, config).groupBy("row_key")
    leaks = stored(
        leaks.agg(F.count("*").alias("n_items"), best_match.alias("best")), "leaks"
    )
    flagged = join_lookup(
        docs.select(row_key().alias("row_key")), leaks, ["row_key"], "left"
    )
    return flagged.select(
        "row_key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.matched_tokens", F.lit(0)).alias("matched_tokens"),
        F.coalesce("best.reworded", F.lit(False)).alias("reworded"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows not flagged by :func:`flag_documents`, preserving all columns."""
    return exclude_documents(docs, row_key(), find_leaks(docs, benchmark, config))
