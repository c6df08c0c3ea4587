r"""Chat formatting that is checked by parsing its own output. It uses built-in functions only.

    conversation := "<s>" turn*
    turn         := "[SYS]" text "[/SYS]" | "[INST]" text "[/INST]" | "[REPLY]" text "</s>"
                  | "[ROLE]" text "[TEXT]" text "[/ROLE]"          (any other role, by name)
    text         := any characters that do not spell a marker

A marker inside a text is disarmed by a backslash after its first character, as in `<\/s>`. The parser
takes one backslash out of every such spelling, so a text that already has one needs a second.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    format_string,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from linkdrift.llm.documents import sanitize_text

BEGIN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
NAME_OPEN = "[ROLE]"
NAME_END = "[TEXT]"
NAME_CLOSE = "[/ROLE]"
MARKERS = [
    BEGIN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    NAME_OPEN,
    NAME_END,
    NAME_CLOSE,
]
TRAINED_ROLE = "assistant"


def _marker_start_pattern(backslashes: str) -> str:
    """Matches the first character of a marker whose remainder follows after that many backslashes."""
    spellings = (
        f"(?<={re.escape(marker[0])}){backslashes}{re.escape(marker[1:])}"
        for marker in MARKERS
    )
    return rf"([\[<])(?={'|'.join(spellings)})"


# Possessive quantifiers keep Java's matcher from recursing on long texts.
_TEXT_PATTERN = rf"(?:[^\[<]++|(?!{'|'.join(map(re.escape, MARKERS))})[\[<])*+"
_ROLE_PATTERNS = [
    f"{re.escape(opener)}{_TEXT_PATTERN}{re.escape(closer)}"
    for opener, closer in ROLE_MARKERS.values()
]
_TURN_PATTERN = "|".join(
    [
        *_ROLE_PATTERNS,
        f"{re.escape(NAME_OPEN)}{_TEXT_PATTERN}{re.escape(NAME_END)}{_TEXT_PATTERN}{re.escape(NAME_CLOSE)}",
    ]
)

# Ever stronger escapes: none, markers, and markers together with their escaped spellings. The last always works.
_ESCAPE_LEVELS: list[Callable[[Column], Column]] = [
    lambda text: text,
    lambda text: regexp_replace(text, _marker_start_pattern(""), r"$1\\"),
    lambda text: regexp_replace(text, _marker_start_pattern(r"\\*+"), r"$1\\"),
]


def format_turns(turns: DataFrame) -> DataFrame:
    """Render every row of `conv_id`, `turn`, `role` and `text` on its own. Nothing is shuffled or gathered.

    A turn is rendered, parsed and compared with its source, and is escaped further until the two are
    identical. So text that cannot be misread stays as it is. A null text or role counts as empty.

    Returns `conv_id`, `turn` and the loss mask `segments`: the pieces of the rendered turn in order, each a
    `text` with `loss` set if it is what an assistant said. Use this for conversations of unbounded length.
    """
    return _with_escape_levels(turns).select(
        "conv_id", "turn", _render_turn(struct("source", "level")).alias("segments")
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """Render turns as `format_turns` does, and join them into one row per conversation.

    The whole conversation is parsed and compared once more, and a difference fails the job. Returns `conv_id`,
    `formatted`, the number of `escaped_turns` and the `segments` of which `formatted` consists.

    Turns are ordered by `turn` with nulls last, then by role and text. Repeated rows are all kept, rows with a
    null `conv_id` form one conversation, other columns are ignored, and no rows give no rows. Texts may have any
    length, but a conversation becomes one value, so it has to fit in an executor's memory.
    """
    entry = struct(col("turn").isNull(), "turn", "source", "level")
    gathered = (
        _with_escape_levels(turns)
        .groupBy("conv_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    segments = concat(
        array(_make_segment(lit(BEGIN))), flatten(transform("entries", _render_turn))
    )
    chats = gathered.withColumn("segments", segments).withColumn(
        "formatted", _concat_segments(col("segments"))
    )
    is_faithful = parse_chat(col("formatted")) == col("entries.source")
    failure = raise_error(
        format_string("conversation %s does not read back as it was written", "conv_id")
    )
    return chats.select(
        "conv_id",
        when(is_faithful, col("formatted")).otherwise(failure).alias("formatted"),
        size(F.filter("entries", lambda turn: turn.level > 0)).alias("escaped_turns"),
        "segments",
    )


def parse_chat(formatted: Column) -> Column:
    """The well-formed turns of a formatted text, as an array of `role` and unescaped `text`."""
    return transform(regexp_extract_all(formatted, lit(_TURN_PATTERN), 0), _parse_turn)


def unescape(text: Column) -> Column:
    return regexp_replace(text, _marker_start_pattern(r"\\++") + r"\\", "$1")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and in order."""
    trained = F.filter(segments, lambda segment: segment.loss)
    return array_join(transform(trained, lambda segment: unescape(segment.text)), "")


def audit_round_trip(chats: DataFrame) -> DataFrame:
    """Sizes and digests of what a consumer recovers from each row of `format_chats`, to audit an export.

    `turns_sha256` covers each turn's role and text, each followed by a line feed.
    """
    parsed = chats.withColumns(
        {
            "turns": parse_chat(col("formatted")),
            "trained": trained_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _parse_turn(turn: Column) -> Column:
    def between(opener: str, closer: str) -> Column:
        return substring(
            turn, len(opener) + 1, length(turn) - len(opener) - len(closer)
        )

    def parsed(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), unescape(text).alias("text"))

    named = between(NAME_OPEN, NAME_CLOSE)
    standard = [
        when(turn.startswith(opener), parsed(lit(role), between(opener, closer)))
        for role, (opener, closer) in ROLE_MARKERS.items()
    ]
    other = parsed(
        unescape(substring_index(named, NAME_END, 1)),
        substring_index(named, NAME_END, -1),
    )
    return coalesce(*standard, other)


def _with_escape_levels(turns: DataFrame) -> DataFrame:
    """Each turn as its `source`, with the `level` of the weakest escape under which it reads back unchanged."""
    source = struct(
        sanitize_text(col("role").cast("string")).alias("role"),
        sanitize_text().alias("text"),
    )
    level = coalesce(
        *(
            when(_is_round_trip_safe(col("source"), escape), n)
            for n, escape in enumerate(_ESCAPE_LEVELS)
        )
    )
    return turns.select("conv_id", "turn", source.alias("source")).withColumn(
        "level", level
    )


def _render_turn(turn: Column) -> Column:
    return coalesce(
        *(
            when(turn.level == n, _build_segments(turn.source, escape))
            for n, escape in enumerate(_ESCAPE_LEVELS)
        )
    )


def _is_round_trip_safe(source: Column, escape: Callable[[Column], Column]) -> Column:
    return parse_chat(_concat_segments(_build_segments(source, escape))) == array(
        source
    )


def _build_segments(source: Column, escape: Callable[[Column], Column]) -> Column:
    def marker(side: int, otherwise: Column) -> Column:
        return coalesce(
            *(
                when(source.role == role, pair[side])
                for role, pair in ROLE_MARKERS.items()
            ),
            otherwise,
        )

    return array(
        _make_segment(
            marker(0, concat(lit(NAME_OPEN), escape(source.role), lit(NAME_END)))
        ),
        _make_segment(escape(source.text), source.role == TRAINED_ROLE),
        _make_segment(marker(1, lit(NAME_CLOSE))),
    )


def _make_segment(text: Column, loss: Column | bool = False) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _concat_segments(segments: Column) -> Column:
    return array_join(segments.text, "")
