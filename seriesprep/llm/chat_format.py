"""Apply a chat template to turns with typed content parts, using only built-in Spark functions.

A visitor flattens each turn's parts in order. Text is escaped. Image, audio and document parts are
replaced with a placeholder, and their URI and expanded token count are recorded::

    <s>[SYS]Be brief.[/SYS][INST]What is this?<image>[/INST][ANS]A rain gauge.</s>
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from seriesprep.llm.common.rows import pack_rows, unpack_rows, with_struct_fields
from seriesprep.operators.blocks import RunningTotal, with_running_totals
from seriesprep.operators.columns import aliased
from seriesprep.operators.lookup import Lookup
from seriesprep.series import Series
from seriesprep.session import materialize

PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TRAINED_ROLE = "assistant"

_SEGMENT_KEY = ("conv_id", "segment")
_PIECE_KEY = (*_SEGMENT_KEY, "piece")

# Chat template: the BOS token, per-role turn delimiters, and attachment placeholders.
_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
_ROLE_OPEN = "[ROLE]"
_ROLE_CLOSE = "[/ROLE]"
_OTHER_CLOSE = "[/TURN]"
_PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
_CLOSERS = (*(close for _, close in _ROLE_DELIMITERS.values()), _OTHER_CLOSE)
_OPENERS = tuple(opener for opener, _ in _ROLE_DELIMITERS.values())
CONTROL_STRINGS = (
    _BOS_TOKEN,
    *_OPENERS,
    *_CLOSERS,
    _ROLE_OPEN,
    _ROLE_CLOSE,
    *_PLACEHOLDERS.values(),
)

# Entities used to escape the first character of a control string, or of one of these entities.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def make_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given kind; omitted ``PART_FIELDS`` default to null."""
    fields = fields | {"kind": lit(kind)}
    typed_fields = {
        name: fields.get(name, lit(None)).cast(dtype)
        for name, dtype in PART_FIELDS.items()
    }
    return struct(*aliased(typed_fields))


def with_text_parts(turns_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``parts`` array that wraps ``text_col`` in a single text part."""
    return turns_df.withColumn("parts", array(make_part("text", text=col(text_col))))


@dataclass(frozen=True)
class PartVisitor:
    """Maps each kind of content part to its rendered text and expanded token count.

    An attachment whose size is missing or not positive counts as one patch, frame or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 576

    def visit(self, part: Column) -> Column:
        """Return the flattened struct for a part. Null parts and unknown kinds are treated as text."""
        return (
            when(part["kind"] == "image", self.visit_image(part))
            .when(part["kind"] == "audio", self.visit_audio(part))
            .when(part["kind"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render escaped text, which adds no attachment tokens."""
        return _flat_part(
            "text", escape(coalesce(part["text"], lit(""))), lit(None), lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per square patch."""
        x_patches, y_patches = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _attachment_part("image", part, x_patches * y_patches)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting one token per frame."""
        return _attachment_part(
            "audio", part, _ceil_units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        return _attachment_part(
            "document", part, _ceil_units(part["pages"]) * self.tokens_per_page
        )


def format_chats(
    turns_df: DataFrame, visitor: PartVisitor = PartVisitor(), turns_per_row: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are ignored.

    Returns one row per ``conv_id``, ``segment`` and ``piece``, with at most ``turns_per_row`` turns.
    A segment spans that many turn numbers, so a typical conversation fits in one row and a very long
    one is distributed across tasks. ``piece`` is 0 unless duplicate or null turn numbers push a
    segment over the limit. It is then split in turn order, with ties broken by a content hash.

    - ``text``: the formatted turns, and ``n_turns``, the turn count.
    - ``loss_spans``: ``start`` and ``end`` of each assistant text part, in zero-based code points.
    - ``attachments``: ``kind``, ``uri``, ``start`` and ``n_tokens`` of each placeholder, in order.
    - ``attachment_tokens``: the total expanded token count of all placeholders.

    A null role, text or parts array is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, in a null segment. Turns with the same number are
    ordered by role and content, and duplicate rows are preserved. Empty input returns no rows.
    """
    df = turns_df.select(
        "conv_id",
        floor(col("turn") / turns_per_row).alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce(transform("parts", lambda part: visitor.visit(part)), array()).alias(
            "flat"
        ),
    )
    df = _assign_pieces(df, turns_per_row)
    opener, closer = _get_role_delimiters(col("role"))
    rendered = concat(opener, array_join(col("flat.text"), ""), closer)
    df = df.withColumns(
        {"rendered": rendered, "flat": _locate_parts("flat", length(opener))}
    )

    turn_window = Window.partitionBy(*_PIECE_KEY).orderBy(
        "turn", "role", "rendered", "flat"
    )
    cumulative_length = F.sum(length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumn(
        "offset", len(_BOS_TOKEN) + cumulative_length - length("rendered")
    )
    shifted_parts = transform(
        "flat", lambda part: part.withField("start", part.start + col("offset"))
    )
    sorted_turns = sort_array(
        collect_list(struct("offset", "rendered", shifted_parts.alias("flat")))
    )
    chats_df = df.groupBy(*_PIECE_KEY).agg(sorted_turns.alias("turns"))

    parts = flatten(col("turns.flat"))
    loss_parts = F.filter(parts, lambda part: part.is_trained)
    attachments = F.filter(parts, lambda part: part.kind != "text")
    output_cols = {
        "text": concat(lit(_BOS_TOKEN), array_join(col("turns.rendered"), "")),
        "n_turns": size("turns").cast("long"),
        "loss_spans": transform(loss_parts, _part_span),
        "attachments": transform(
            attachments, lambda part: part.dropFields("length", "is_trained")
        ),
        "attachment_tokens": aggregate(
            attachments, expr("0L"), lambda acc, part: acc + part.n_tokens
        ),
    }
    return chats_df.select(*_PIECE_KEY, *aliased(output_cols))


def parse_chats(chats_df: DataFrame) -> DataFrame:
    """Parse formatted chats using only their ``text`` and ``loss_spans`` columns.

    Adds ``turns``, each with its ``role`` and unescaped ``text`` (placeholders are retained), and
    ``loss_text``, the unescaped text covered by the loss mask.
    """
    packed_df = pack_rows(chats_df, text=col("text"), spans=col("loss_spans"))
    raw_turns = split(
        substr("text", lit(len(_BOS_TOKEN) + 1)), _regex_alternation(_CLOSERS)
    )
    span_texts = transform(
        "spans", lambda s: substr("text", s.start + 1, s.end - s.start)
    )
    parsed = struct(
        transform(F.filter(raw_turns, lambda piece: piece != ""), _parse_turn).alias(
            "turns"
        ),
        unescape(array_join(span_texts, "")).alias("loss_text"),
    )
    return unpack_rows(with_struct_fields(packed_df, parsed), "turns", "loss_text")


def escape(text: Column) -> Column:
    """Escape only control strings, entities, and trailing prefixes the next part could complete."""
    for character, entity in _ENTITIES.items():
        suffixes = [
            s[1:] for s in (*CONTROL_STRINGS, *_ENTITIES.values()) if s[0] == character
        ]
        partial_suffixes = sorted(
            {suffix[:end] for suffix in suffixes for end in range(len(suffix))}
        )
        pattern = rf"{re.escape(character)}(?={_regex_alternation(suffixes)}|{_regex_alternation(partial_suffixes)}\z)"
        text = regexp_replace(text, pattern, entity)
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape``. Also works on concatenated escaped strings."""
    for character, entity in reversed(_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def _assign_pieces(df: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn a ``piece``. Finding oversized segments scans only ids and turn numbers."""
    counts_df = df.groupBy(*_SEGMENT_KEY).count()
    oversized = Lookup.of(
        counts_df.where(col("count") > max_turns).drop("count"), _SEGMENT_KEY
    )
    unsplit_df = df.withColumn("piece", lit(0).cast("long"))
    if not oversized.max_bytes:
        return unsplit_df
    oversized = oversized.materialized()
    return oversized.attach(unsplit_df, "anti").unionByName(
        _split_segments(oversized.attach(df, "semi"), max_turns)
    )


def _split_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Number the turns in each segment, and start a new ``piece`` every ``max_turns`` turns.

    Duplicate turns are shuffled as one row with a count, then exploded within their pieces.
    """
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    distinct_df = materialize(
        distinct_df.withColumn("content", xxhash64("role", "flat"))
    )
    turn_series = Series(_SEGMENT_KEY, "turn", ("content",))
    numbered_df = with_running_totals(
        distinct_df, turn_series, {"until": RunningTotal(col("copies"))}
    )
    piece_expr = f"explode(sequence((until - copies) div {max_turns}, (until - 1) div {max_turns})) AS piece"
    # Set the partition count explicitly, or AQE would coalesce these few rows before the explode.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces_df = numbered_df.selectExpr("*", piece_expr).repartition(
        n_partitions, *_PIECE_KEY
    )
    first_index = greatest(col("until") - col("copies"), col("piece") * max_turns)
    last_index = least("until", (col("piece") + 1) * max_turns) - 1
    exploded_df = pieces_df.withColumn(
        "place", explode(sequence(first_index, last_index))
    )
    return exploded_df.select(*df.columns, "piece")


def _flat_part(kind: str, text: Column, uri: Column, n_tokens: Column) -> Column:
    fields = {"kind": lit(kind), "text": text, "uri": uri.cast("string")}
    return struct(*aliased(fields), n_tokens.cast("long").alias("n_tokens"))


def _attachment_part(kind: str, part: Column, n_tokens: Column) -> Column:
    return _flat_part(kind, lit(_PLACEHOLDERS[kind]), part["uri"], n_tokens)


def _ceil_units(amount: Column) -> Column:
    """Round ``amount`` up, defaulting to 1 if it is null, not positive or implausibly large."""
    return when((amount > 0) & (amount < 2**31), ceil(amount)).otherwise(1)


def _get_role_delimiters(role: Column) -> tuple[Column, Column]:
    """Return a turn's opening and closing delimiters. Unknown roles are named in the opener."""
    opener = concat(lit(_ROLE_OPEN), escape(role), lit(_ROLE_CLOSE))
    closer = lit(_OTHER_CLOSE)
    for name, delimiters in _ROLE_DELIMITERS.items():
        opener = when(role == name, delimiters[0]).otherwise(opener)
        closer = when(role == name, delimiters[1]).otherwise(closer)
    return opener, closer


def _locate_parts(parts_col: str, base_offset: Column) -> Column:
    """Replace each flattened part's text with its offset in the turn, length and loss mask flag."""

    def locate_part(part: Column, index: Column) -> Column:
        start = aggregate(
            F.slice(parts_col, 1, index),
            base_offset,
            lambda acc, p: acc + length(p.text),
        )
        fields = {
            "kind": part.kind,
            "uri": part.uri,
            "start": start,
            "n_tokens": part.n_tokens,
            "length": length(part.text),
            "is_trained": (part.kind == "text") & (col("role") == TRAINED_ROLE),
        }
        return struct(*aliased(fields))

    return transform(parts_col, locate_part)


def _part_span(located: Column) -> Column:
    return struct(
        located.start.alias("start"), (located.start + located.length).alias("end")
    )


def _parse_turn(piece: Column) -> Column:
    role_pattern = f"{re.escape(_ROLE_OPEN)}(.*?){re.escape(_ROLE_CLOSE)}"
    role = unescape(regexp_extract(piece, f"(?s)^{role_pattern}", 1))
    for name, (opener, _) in _ROLE_DELIMITERS.items():
        role = when(piece.startswith(opener), name).otherwise(role)
    content = regexp_extract(
        piece, f"(?s)^(?:{_regex_alternation(_OPENERS)}|{role_pattern})(.*)", 2
    )
    return struct(role.alias("role"), unescape(content).alias("text"))


def _regex_alternation(strings: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"
