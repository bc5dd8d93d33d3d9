"""Conversations rendered as one training text each, proven by reading them back.

The format is a small grammar: a conversation is a row of turns, and a turn is
``[INST] role [/INST] text </s>`` without the blanks. Texts may hold the same
control strings. A conversation is first rendered as it is and parsed again; if
the turns that come back differ from the source, the texts and roles that hold
control strings are escaped by a backslash after the first character, which
the parser takes out again. The parser is deterministic, so equal turns prove
that a reader of the format finds just what was written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings before a role, between role and text, and after a text."""

    begin: str = "[INST]"
    middle: str = "[/INST]"
    end: str = "</s>"

    def __post_init__(self):
        firsts = {c[0] for c in self.controls}
        if len(set(self.controls)) < 3 or any(len(c) < 2 or "\\" in c or firsts & set(c[1:]) for c in self.controls):
            raise ValueError("control strings must differ, and the first characters must not occur again in them")

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.begin, self.middle, self.end

    def _after_first(self, escaped: str) -> str:
        """Matches the place after a control string's first character, ``escaped`` being what follows it."""
        return "|".join(f"(?<=\\Q{c[0]}\\E){escaped}(?=\\\\*\\Q{c[1:]}\\E)" for c in self.controls)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first(""), "\\\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first("\\\\"), "")


def _join(parts: Column) -> Column:
    return F.array_join(parts, "")


def render(turns: Column, template: ChatTemplate, escaped: bool) -> Column:
    """The text of an array of ``role`` and ``text`` structs."""
    put = template.escape if escaped else lambda text: text
    return _join(
        F.transform(
            turns,
            lambda t: F.concat(
                F.lit(template.begin), put(t["role"]), F.lit(template.middle), put(t["text"]), F.lit(template.end)
            ),
        )
    )


def parse(formatted: Column, template: ChatTemplate) -> Column:
    """The turns of a formatted conversation, as ``role``, ``text`` and ``raw`` (the text as it stands there).

    Each turn ends at the first end string, and its role at the first middle
    string. What doesn't follow the grammar comes back with a null role or text.
    """
    pieces = F.split(formatted, f"\\Q{template.end}\\E")
    turns = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        halves = F.split(piece, f"\\Q{template.middle}\\E", 2)
        head, raw = F.get(halves, F.lit(0)), F.get(halves, F.lit(1))
        role = F.when(F.startswith(head, F.lit(template.begin)), F.substring(head, len(template.begin) + 1, 1 << 30))
        return F.struct(template.unescape(role).alias("role"), template.unescape(raw).alias("text"), raw.alias("raw"))

    return F.transform(turns, turn)


def _plain(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate(), learned_role: str = "assistant"
) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text, its ``turns`` read back, and the ``loss_mask``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Rows are ordered by turn,
    equal turns by role and text; null roles and texts count as empty, and
    repeated rows stay. The mask lists the spans (``start`` from 0, ``length``) of
    the learned role's texts in the formatted text. A conversation that could not
    be read back would fail the job.
    """
    empty = F.lit("")
    turn = F.struct(
        F.col("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    source = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    source = source.select("conv_id", _plain(F.col("rows")).alias("source"))
    tried = source.withColumn("formatted", render(F.col("source"), template, escaped=False))
    same = F.coalesce(_plain(parse(F.col("formatted"), template)) == F.col("source"), F.lit(False))
    written = tried.withColumn(
        "formatted", F.when(same, F.col("formatted")).otherwise(render(F.col("source"), template, escaped=True))
    )
    read = written.withColumn("turns", parse(F.col("formatted"), template))
    proven = F.when(_plain(F.col("turns")) == F.col("source"), F.col("turns")).otherwise(
        F.raise_error(F.concat(F.lit("not readable: conversation "), F.col("conv_id").cast("string")))
    )
    read = read.select("conv_id", "formatted", proven.alias("turns"))
    return read.withColumn("loss_mask", _loss_mask(F.col("turns"), F.col("formatted"), template, learned_role))


def _loss_mask(turns: Column, formatted: Column, template: ChatTemplate, learned_role: str) -> Column:
    """Spans of the learned role's texts, found from the lengths of the formatted turns."""
    pieces = F.split(formatted, f"\\Q{template.end}\\E")
    spans = F.aggregate(
        F.arrays_zip(turns.alias("turn"), F.slice(pieces, 1, F.size(turns)).alias("piece")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["piece"]) + len(template.end)).alias("at"),
            F.when(
                x["turn"]["role"] == learned_role,
                F.concat(
                    done["spans"],
                    F.array(F.struct(
                        (done["at"] + F.length(x["piece"]) - F.length(x["turn"]["raw"])).alias("start"),
                        F.length(x["turn"]["raw"]).alias("length"),
                    )),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
    )
    return spans["spans"]


def masked_text(formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the mask, unescaped, with nothing between the spans."""
    return _join(
        F.transform(loss_mask, lambda s: template.unescape(F.substring(formatted, s["start"] + 1, s["length"])))
    )
