"""Chat transcripts as training text, from a declarative template.

A finite-state machine over the roles tells whether turns follow the template's order. Each
turn becomes segments of text, and each segment says whether the training loss counts it.
Control strings inside a message are escaped, so the output can be read back exactly.
Everything is built-in SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written down.

    A turn is ``opening``, its role, ``header_end``, its message and ``closing``. ``order``
    gives for each state the state that each allowed role leads to; a conversation is well
    ordered if it starts in ``start`` and ends in one of ``final``. ``opening`` and
    ``closing`` must begin with ``<|``, which no written message contains.
    """

    opening: str = "<|im_start|>"
    header_end: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })


CHATML = ChatTemplate()


def escaped(text: Column) -> Column:
    """``text`` with a backslash more in each ``<|``, ``<\\|``, ``<\\\\|`` and so on, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def end_state(roles: Column, template: ChatTemplate = CHATML) -> Column:
    """The state after ``roles``; null as soon as a role comes out of turn."""
    moves = [F.lit(x) for state, by_role in template.order.items() for role, to in by_role.items() for x in (f"{state}\n{role}", to)]
    step = lambda state, role: F.try_element_at(F.create_map(*moves), F.concat(state, F.lit("\n"), role))
    return F.aggregate(roles, F.lit(template.start), step)


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``; others are ignored).

    Returns ``conv_id, well_ordered, segments, formatted``: ``segments`` is an array of
    ``(text, loss)`` in order and ``formatted`` their joined text. Turns are ordered by
    ``turn``, then role and text; repeated rows stay repeated turns. A null role or text is
    empty. Conversations out of order are formatted too and have ``well_ordered`` false.
    Roles are written percent-encoded, which leaves plain names as they are.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    def written(turn: Column) -> Column:
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.concat(F.lit(template.opening), F.url_encode(turn["role"]), F.lit(template.header_end)), F.lit(False)),
            segment(escaped(turn["text"]), turn["role"].isin(*template.trained_roles)),
            segment(F.lit(template.closing), F.lit(False)))

    return (told.select("conv_id", F.coalesce(end_state(F.col("turns.role"), template).isin(*template.final), F.lit(False)).alias("well_ordered"),
                        F.flatten(F.transform("turns", written)).alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    quote = lambda s: "".join(f"\\x{{{ord(c):x}}}" for c in s)
    turn = F.lit(f"(?s){quote(template.opening)}(.*?){quote(template.header_end)}(.*?){quote(template.closing)}")
    return F.zip_with(F.regexp_extract_all(formatted, turn, F.lit(1)), F.regexp_extract_all(formatted, turn, F.lit(2)),
                      lambda role, text: F.struct(F.url_decode(role).alias("role"), unescaped(text).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text that the loss counts, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Formats ``turns`` and reads them back: sizes and SHA-256 digests of what each conversation says.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line end, text and line end of each turn),
    ``loss_chars, loss_sha256`` (all text that the loss counts), ``formatted_chars`` and
    ``well_ordered``.
    """
    told = format_conversations(turns, template).select(
        "conv_id", "well_ordered", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"), trained_text(F.col("segments")).alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "well_ordered")
