"""Format conversations of typed content parts as training text, and parse that text back into turns.

Each turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` followed by a newline. A visitor flattens
its parts in order: text is inlined, while an image, audio clip or document becomes a numbered placeholder such as
``<|image_2|>``. The attachment's URI and expanded token count are recorded alongside the text.

Every control token begins with ``<|``. Texts and roles are escaped by inserting a backslash after each ``<`` that
precedes a pipe, a backslash or the end of the string, so content cannot inject one, even across two parts.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.llm.documents import explode_copies, words
from tillvoice.operators.frames import null_safe_join
from tillvoice.operators.ranking import compute_value_distribution
from tillvoice.sources.scratch import materialise

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
# Three control tokens plus the role.
_MARKUP_TOKENS_PER_TURN = 4

# Schema of a content part. Each part type populates only the fields that apply to it.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def part(kind: str, **fields: Column) -> Column:
    """Build a 'text', 'image', 'audio' or 'document' content part from columns named as in ``PART_FIELDS``."""
    values = {"type": F.lit(kind), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def count_words(text: Column) -> Column:
    return F.size(words(F.coalesce(text, F.lit(""))))


class PartVisitor(ABC):
    """Builds a single column expression that dispatches on the part type.

    A null part or type is treated as text. An unknown type is treated as a document so that its URI is preserved.
    """

    def visit(self, content: Column) -> Column:
        kind = F.coalesce(content["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(content))
            .when(kind == "image", self.visit_image(content))
            .when(kind == "audio", self.visit_audio(content))
            .otherwise(self.visit_document(content))
        )

    @abstractmethod
    def visit_text(self, content: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, content: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, content: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, content: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens each part to its escaped ``text`` or ``placeholder`` name, plus its token count in ``tokens``.

    Tokens are counted per patch for images, per second for audio and per page for documents. A missing,
    non-positive or non-finite size counts as one unit. ``count_tokens`` counts the tokens in text; pass a
    tokenizer-based function for exact lengths.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    count_tokens: Callable[[Column], Column] = count_words

    def visit_text(self, content: Column) -> Column:
        return _make_flat_part(
            escape(content["text"]), None, self.count_tokens(content["text"])
        )

    def visit_image(self, content: Column) -> Column:
        patches_x, patches_y = (
            _ceil_or_one(content[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _make_flat_part(None, "image", patches_x * patches_y)

    def visit_audio(self, content: Column) -> Column:
        return _make_flat_part(
            None, "audio", _ceil_or_one(content["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, content: Column) -> Column:
        return _make_flat_part(
            None, "document", _ceil_or_one(content["pages"]) * self.tokens_per_page
        )


def _make_flat_part(
    text: Column | None, placeholder: str | None, tokens: Column
) -> Column:
    return F.struct(
        F.lit(text).cast("string").alias("text"),
        F.lit(placeholder).cast("string").alias("placeholder"),
        tokens.cast("long").alias("tokens"),
    )


def _ceil_or_one(value: Column) -> Column:
    return F.when((value > 0) & (value < 2.0**53), F.ceil(value)).otherwise(1)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartFlattener(),
    loss_role: str = "assistant",
    loss_on_turn_end: bool = False,
    turns_per_section: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``part``) as training text.

    Returns one row per ``conv_id`` and ``section`` with ``formatted``, ``n_turns``, ``n_tokens`` (with attachments
    expanded), ``loss_spans`` (``start`` and ``length`` of each text from ``loss_role``) and ``attachments``
    (``number``, ``type``, ``uri``, ``start`` and ``tokens``). Positions are zero-based UTF-8 byte offsets.

    Turns are ordered by ``turn``, nulls last, then by role and content; duplicate rows are kept. Null roles, texts
    and part lists are treated as empty, texts are never truncated, and null ids form a single conversation. Extra
    columns are ignored, and empty input gives an empty result. To bound the data per task, conversations are split
    into zero-based sections of at most ``turns_per_section`` turns, regardless of how the turns are numbered.
    """
    if turns_per_section < 1:
        raise ValueError("turns_per_section must be at least 1")
    role = F.coalesce(F.col("role"), F.lit("")).alias("role")
    message = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, "parts")
    section_window = Window.partitionBy("conv_id", "section")
    turn = F.row_number().over(section_window.orderBy("message")).alias("turn")
    messages = _assign_sections(
        turns.select("conv_id", message.alias("message")), turns_per_section
    )
    numbered_turns = messages.select(
        "conv_id", "section", turn, "message.role", "message.parts"
    )
    part_index = F.col("place")
    parts = (
        numbered_turns.withColumn("n_parts", F.size("parts"))
        .select(
            "conv_id",
            "section",
            "turn",
            "role",
            "n_parts",
            F.posexplode_outer("parts").alias("place", "part"),
        )
        .withColumn("opens", part_index.isNull() | (part_index == 0))
        .withColumn(
            "closes", part_index.isNull() | (part_index == F.col("n_parts") - 1)
        )
        .withColumn("flat", visitor.visit(F.col("part")))
    )

    running_window = section_window.orderBy("turn", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placeholder = F.concat(
        F.lit("<|"),
        "flat.placeholder",
        F.lit("_"),
        F.col("number").cast("string"),
        F.lit("|>"),
    )
    head_len, body_len, tail_len = (
        F.octet_length(name) for name in ("head", "body", "tail")
    )
    rendered_parts = (
        parts.withColumn("number", F.count("flat.placeholder").over(running_window))
        .withColumn(
            "head",
            _text_or_empty(
                "opens",
                F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)),
            ),
        )
        .withColumn("body", F.coalesce(placeholder, "flat.text"))
        .withColumn("tail", _text_or_empty("closes", F.lit(TURN_END)))
        .withColumn(
            "start",
            F.sum(head_len + body_len + tail_len).over(running_window)
            - body_len
            - tail_len,
        )
    )

    is_attachment = F.col("flat.placeholder").isNotNull()
    masked_len = F.when(is_attachment, body_len).otherwise(0)
    loss_len = body_len - masked_len + (tail_len if loss_on_turn_end else 0)
    span = F.struct(
        (F.col("start") + masked_len).alias("start"), loss_len.alias("length")
    )
    attachment = F.struct("number", "part.type", "part.uri", "start", "flat.tokens")
    markup = F.struct("turn", "place", F.concat("head", "body", "tail").alias("markup"))
    return rendered_parts.groupBy("conv_id", "section").agg(
        F.array_join(_collect_sorted(markup)["markup"], "").alias("formatted"),
        F.count_if("opens").alias("n_turns"),
        (F.sum("flat.tokens") + F.count_if("opens") * _MARKUP_TOKENS_PER_TURN).alias(
            "n_tokens"
        ),
        _collect_sorted(
            F.when((F.col("role") == loss_role) & (loss_len > 0), span)
        ).alias("loss_spans"),
        _collect_sorted(F.when(is_attachment, attachment)).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``text`` of each turn. Placeholders are left in the text."""

    def parse_turn(turn):
        role = F.substring_index(turn, ROLE_END, 1)
        content = F.substring_index(turn, ROLE_END, -1)
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(content, TURN_END, 1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_spans(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span."""

    def slice_spans(data):
        return F.transform(
            spans,
            lambda span: F.substring(data, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    # Wrap the text in a single-element array so that it is encoded once rather than once per span.
    return F.transform(
        F.transform(F.array(formatted.cast("binary")), slice_spans)[0], unescape
    )


def _assign_sections(messages: DataFrame, size: int) -> DataFrame:
    """Add each ``message``'s ``section``. Only multi-section conversations are ranked, using a distributed ranking."""
    turn_counts = messages.groupBy("conv_id").count()
    long_convs = materialise(
        turn_counts.filter(F.col("count") > size), "long-conversations"
    )
    unsplit = messages.withColumn("section", F.lit(0).cast("long"))
    if long_convs.isEmpty():
        return unsplit
    ranked = compute_value_distribution(
        null_safe_join(messages, long_convs, ["conv_id"], "semi"),
        ["conv_id"],
        "message",
    )
    split = explode_copies(ranked).select(
        "conv_id", "message", F.expr(f"(at_most - copy) div {size}").alias("section")
    )
    return null_safe_join(unsplit, long_convs, ["conv_id"], "anti").unionByName(split)


def _text_or_empty(condition: str, text: Column) -> Column:
    return F.when(F.col(condition), text).otherwise("")


def _collect_sorted(element: Column) -> Column:
    return F.sort_array(F.collect_list(element))
