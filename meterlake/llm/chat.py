"""Format conversations as training windows that fit a token budget.

Conversations are split into windows using prefix sums of per-turn token counts. Each window is
packed greedily and ends before a user turn when that keeps a question with its answer. Every window
after the first starts with the system turn and some recent history. These are context only: the
loss mask covers each assistant message exactly once, in the window where it is new.

Turns are shuffled once into sections, and each section is split into windows within its partition.
A typical conversation is a single section. A long one is first split into bounded-size sections,
each with copies of the turns its windows repeat, so no task has to hold the whole conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.corpus import stored, text_or_empty
from meterlake.operators.joins import join_lookup
from meterlake.operators.ordering import with_running_total

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Applied in this order and unescaped in reverse. Escaped text contains no control tokens.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

_TOKEN_ESTIMATE_PATTERN = r"[\p{L}\p{M}]{1,5}|\p{N}{1,3}|\S"
# Per-turn template overhead: two markers, the role and two newlines.
_TEMPLATE_TOKENS = 5

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_windows")
# During the audit, these columns hold raw text until all chunks are merged and can be hashed.
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


@dataclass(frozen=True)
class TokenBudget:
    """The maximum tokens per window, and how many of them may be repeated history.

    A section holds ``section_windows`` windows' worth of tokens, which bounds task memory. Windows
    also end at section boundaries, so a long conversation gets one shorter window per section.
    """

    tokens: int = 1024
    history_tokens: int = 256
    section_windows: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.tokens:
            raise ValueError("The history must leave room for new turns.")
        if self.section_windows < 1:
            raise ValueError("A section must hold at least one window.")

    @property
    def section_tokens(self) -> int:
        return self.section_windows * self.tokens


def _escape(value: Column, escapes: tuple) -> Column:
    for raw, escaped in escapes:
        value = F.replace(value, F.lit(raw), F.lit(escaped))
    return value


def _unescape(value: Column, escapes: tuple) -> Column:
    for raw, escaped in reversed(escapes):
        value = F.replace(value, F.lit(escaped), F.lit(raw))
    return value


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary by counting short letter or digit runs and symbols."""
    return F.regexp_count(text, F.lit(_TOKEN_ESTIMATE_PATTERN))


def _conversation_key() -> Column:
    """Wrap the conversation id in a struct to make it a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def _turn_sort_key() -> Column:
    content_hash = F.xxhash64("role", "text").alias("content")
    return F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", content_hash, "given_tokens"
    )


def _turn_token_count() -> Column:
    count = F.coalesce("given_tokens", estimate_tokens(F.col("text")))
    return F.greatest(count, F.lit(0)) + _TEMPLATE_TOKENS


def _assign_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add each turn's ``start`` offset and emit one row per ``section`` that may include it."""
    counted = turns.withColumns(
        {"order": _turn_sort_key(), "tokens": _turn_token_count()}
    )
    cumulative = with_running_total(
        counted, F.col("tokens"), ["order"], ["conversation"]
    )
    start = F.col("running_total") - F.col("tokens")
    is_system = (F.col("role") == "system") & (start == 0)
    context_end = F.when(is_system, F.col("group_total")).otherwise(
        start + budget.history_tokens
    )
    bounds = (
        F.floor(pos / budget.section_tokens)
        for pos in (start, context_end + budget.tokens)
    )
    section = F.explode(F.sequence(*bounds))
    return cumulative.select(
        *turns.columns, start.alias("start"), "tokens", section.alias("section")
    )


def _build_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per section: its sorted, escaped ``turns`` with ``start`` and ``end`` offsets.

    Long conversations are detected by byte size, a cheap upper bound on the token count.
    """
    size = F.sum(
        F.octet_length("text") + F.octet_length("role") + _TEMPLATE_TOKENS
    ).alias("size")
    sizes = turns.groupBy("conv_id").agg(size).select(_conversation_key(), "size")
    long_convs = stored(sizes.filter(F.col("size") > budget.section_tokens), "long")
    turns = turns.select("*", _conversation_key())

    def join_long_convs(how: str) -> DataFrame:
        return join_lookup(turns, long_convs, ["conversation"], how, "size")

    null_columns = dict.fromkeys(
        ("start", "tokens", "section"), F.lit(None).cast("long")
    )
    if long_convs.isEmpty():
        # A constant partition key would prevent Spark from reusing this partitioning.
        sectioned = turns.withColumns(null_columns)
        keys = ["conv_id"]
    else:
        unsplit = join_long_convs("left_anti")
        split = _assign_sections(join_long_convs("left_semi"), budget)
        sectioned = unsplit.withColumns(null_columns).unionByName(split)
        keys = ["conv_id", "section"]

    # Count tokens after the shuffle to use all tasks, regardless of the input partitioning.
    repartitioned = sectioned.drop("conversation").repartition(*keys)
    counted = repartitioned.withColumn(
        "tokens", F.coalesce("tokens", _turn_token_count())
    )
    window_spec = Window.partitionBy("conv_id", "section").orderBy(_turn_sort_key())
    running_total = F.sum("tokens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = counted.withColumn(
        "start", F.coalesce("start", running_total - F.col("tokens"))
    )
    turn = F.struct(
        "start",
        (F.col("start") + F.col("tokens")).alias("end"),
        _escape(F.col("role"), _ROLE_ESCAPES).alias("role"),
        _escape(F.col("text"), _TEXT_ESCAPES).alias("body"),
    )
    sorted_turns = F.sort_array(F.collect_list(turn)).alias("turns")
    return counted.groupBy("conv_id", "section").agg(sorted_turns)


def _section_start(section: Column, capacity: Column, budget: TokenBudget) -> Column:
    """Return the token offset at which a section's new turns start.

    This is the nominal section boundary, moved back to a user turn just before it if there is one.
    Both adjacent sections hold the turns in that range, so they compute the same offset
    independently.
    """
    boundary = section * budget.section_tokens

    def is_nearby_user_turn(turn: Column) -> Column:
        earliest = F.greatest(boundary - capacity, F.col("system") + 1)
        return (turn["role"] == "user") & turn["start"].between(earliest, boundary - 1)

    return F.coalesce(
        F.array_max(F.filter("turns", is_nearby_user_turn)["start"]), boundary
    )


def _window_start_indexes(
    new_indexes: Column, capacity: Column, budget: TokenBudget
) -> Column:
    """Return the indexes of the section's new turns that start a window.

    The first window uses the full capacity. Later ones reserve space for history, unless a single
    exchange needs it. An exchange that would overflow moves to the next window if it fits there.
    """
    system_tokens = F.col("system")
    stride = F.greatest(capacity - budget.history_tokens, F.ceil(capacity / 2))

    def get_turn_start(index: Column) -> Column:
        return F.get("turns", index)["start"]

    def merge_turn(acc: Column, index: Column) -> Column:
        turn = F.get("turns", index)
        starts = acc["begins"]
        window_start = F.greatest(
            get_turn_start(F.element_at(starts, -1)), system_tokens
        )
        user_index = F.when(turn["role"] == "user", index).otherwise(acc["question"])
        user_start = get_turn_start(user_index)
        used_tokens = turn["end"] - window_start
        is_full = used_tokens > F.when(
            window_start == system_tokens, capacity
        ).otherwise(stride)
        can_move = (user_start > window_start) & (
            (user_index == index) | (turn["end"] - user_start <= capacity)
        )
        must_move = (used_tokens > capacity) & (turn["start"] > window_start)
        split_index = F.when(is_full & can_move, user_index).when(must_move, index)
        next_starts = F.when(split_index.isNull(), starts).otherwise(
            F.array_append(starts, split_index)
        )
        return F.struct(next_starts.alias("begins"), user_index.alias("question"))

    initial = F.struct(
        F.slice(new_indexes, 1, 1).alias("begins"), F.lit(-1).alias("question")
    )
    return F.aggregate(new_indexes, initial, merge_turn)["begins"]


def _build_windows(sections: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per window with its ``new`` turns and ``context`` (system turn and history).

    The history consists of the complete turns just before the window that fit its remaining budget.
    """
    turns = F.col("turns")
    first_turn = F.get("turns", 0)
    system_tokens = F.col("system")
    capacity = F.greatest(budget.tokens - system_tokens, F.lit(1))
    section = F.col("section")
    max_history_turns = budget.history_tokens // _TEMPLATE_TOKENS
    is_system = (first_turn["role"] == "system") & (first_turn["start"] == 0)

    def count_turns_before(offset: Column) -> Column:
        """Count turns starting before ``offset``, wrapped in an array so it is evaluated once."""
        matches = F.transform(
            F.array(offset),
            lambda pos: F.filter(turns, lambda turn: turn["start"] < pos),
        )
        return F.size(F.get(matches, 0))

    def build_window(start: Column, stop: Column) -> Column:
        first_token = F.get(turns, start)["start"]
        end_token = F.get(turns, stop - 1)["end"]
        remaining = F.least(
            budget.tokens - system_tokens - (end_token - first_token),
            F.lit(budget.history_tokens),
        )
        lookback = F.least(start, F.lit(max_history_turns))
        history = F.filter(
            F.slice(turns, start - lookback + 1, lookback),
            lambda turn: turn["start"]
            >= F.greatest(first_token - remaining, system_tokens),
        )
        repeats_system = ((system_tokens > 0) & (first_token > 0)).cast("int")
        return F.struct(
            first_token.alias("first_token"),
            F.concat(F.slice(turns, 1, repeats_system), history).alias("context"),
            F.slice(turns, start + 1, stop - start).alias("new"),
        )

    low, high = (
        count_turns_before(_section_start(section + n, capacity, budget))
        for n in (0, 1)
    )
    new_indexes = F.when(
        F.col("low") < F.col("high"), F.sequence("low", F.col("high") - 1)
    )
    stops = F.array_append(F.slice("begins", 2, F.size("begins")), F.col("high"))
    return (
        sections.withColumn("system", F.when(is_system, first_turn["end"]).otherwise(0))
        .withColumn("low", F.when(section.isNull(), 0).otherwise(low))
        .withColumn("high", F.when(section.isNull(), F.size(turns)).otherwise(high))
        .withColumn("new", new_indexes)
        .withColumn("begins", _window_start_indexes(F.col("new"), capacity, budget))
        .select(
            "conv_id", "section", F.inline(F.zip_with("begins", stops, build_window))
        )
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START), turn["role"], F.lit("\n"), turn["body"], F.lit(TURN_END)
    )


def _loss_spans(turns: Column, first_token: Column) -> Column:
    def merge_turn(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + len(TURN_START) + F.length(turn["role"]) + 1
        end = start + F.length(turn["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            (turn["start"] >= first_token) & (turn["role"] == "assistant"), appended
        )
        offset = (end + len(TURN_END)).alias("offset")
        return F.struct(offset, spans.otherwise(acc["spans"]).alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>").alias("spans")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("offset"), empty_spans), merge_turn
    )["spans"]


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per training window.

    A conversation's windows are ordered by ``first_token``. Each has its ``text``, its
    ``loss_spans`` in code points, and the number of leading ``context_turns``. ``token_count``
    supplies the exact count for each text, which is otherwise estimated. Turns are never truncated:
    one too long to fit alongside the system turn gets a window flagged ``over_budget``.
    ``section`` is null unless the conversation was long enough to be split across tasks.

    A null text or role is treated as empty, and null ids form one conversation. Turns with a null
    number sort last, and ties are broken by a hash. Duplicate rows are kept as repeated turns.
    Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    normalized = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (F.lit(None) if token_count is None else token_count)
        .cast("long")
        .alias("given_tokens"),
    )
    windows = _build_windows(_build_sections(normalized, budget), budget)
    windows = windows.withColumn("turns", F.concat("context", "new"))
    n_tokens = F.aggregate(
        "turns",
        F.lit(0).cast("long"),
        lambda acc, turn: acc + turn["end"] - turn["start"],
    )
    return windows.select(
        "conv_id",
        "first_token",
        F.array_join(F.transform("turns", _format_turn), "").alias("text"),
        _loss_spans(F.col("turns"), F.col("first_token")).alias("loss_spans"),
        F.size("context").alias("context_turns"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        "section",
    )


def parse_new_turns() -> Column:
    """Parse the ``role`` and ``text`` of each new turn from a :func:`format_windows` row."""

    def parse_turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        body = segment.substr(
            F.length(role) + 2, F.length(segment) - F.length(role) - 1 - len(TURN_END)
        )
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(body, _TEXT_ESCAPES).alias("text"),
        )

    segments = F.split("text", rf"\Q{TURN_START}\E")
    return F.transform(
        F.filter(segments, lambda _, i: i > F.col("context_turns")), parse_turn
    )


def extract_loss_texts() -> Column:
    """Extract the unescaped texts covered by the loss mask of a :func:`format_windows` row."""

    def extract_span(span: Column) -> Column:
        span_text = F.col("text").substr(span["start"] + 1, span["end"] - span["start"])
        return _unescape(span_text, _TEXT_ESCAPES)

    return F.transform("loss_spans", extract_span)


def _merge_chunks(chunks: DataFrame, *keys: str) -> DataFrame:
    """Sum the counts of each group's chunks and concatenate their texts in order."""
    texts = F.sort_array(
        F.collect_list(F.struct("first_token", *_DIGEST_COLUMNS))
    ).alias("texts")
    groups = chunks.groupBy(*keys).agg(
        F.min("first_token").alias("first_token"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        texts,
    )
    concatenated = {name: F.array_join(f"texts.{name}", "") for name in _DIGEST_COLUMNS}
    return groups.withColumns(concatenated).drop("texts")


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the window texts and loss-masked text.

    They match the source if no turn was dropped, modified or trained on twice. A single-section
    conversation is hashed within its partition. Hashing is sequential, so unlike formatting, this
    check requires even a long conversation to fit in one row.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed = windows.withColumns(
        {"turns": parse_new_turns(), "loss": F.array_join(extract_loss_texts(), "")}
    )
    chunks = parsed.select(
        "conv_id",
        "section",
        "first_token",
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
        F.lit(1).alias("n_windows"),
        F.array_join(lines, "").alias("turns_sha256"),
        F.col("loss").alias("loss_sha256"),
    )

    def with_digests(df: DataFrame, is_complete: Column) -> DataFrame:
        digests = {
            c: F.when(is_complete, F.sha2(c, 256)).otherwise(F.col(c))
            for c in _DIGEST_COLUMNS
        }
        return df.withColumns(digests)

    sections = _merge_chunks(chunks, "conv_id", "section").withColumn(
        "cut", F.col("section").isNotNull()
    )
    conversations = _merge_chunks(
        with_digests(sections, ~F.col("cut")), "conv_id", "cut"
    )
    return with_digests(conversations, F.col("cut")).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        F.col("n_windows").cast("int"),
    )
