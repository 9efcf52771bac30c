"""Chat formatting: conversations of typed parts as one training text with a loss mask.

A message holds an array of parts: text, or an attachment (image, audio, document) with a
reference and a size. Parts are flattened in order; an attachment becomes a placeholder such as
``<image 3.1>`` (turn 3, part 1) and an entry that says how many tokens it expands to. Texts are
escaped so that they can't contain a control string, and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,size:bigint>"

#: Size that one token stands for: pixels of an image, milliseconds of audio, bytes of a document.
UNITS_PER_TOKEN = {"image": 784, "audio": 40, "document": 4}

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for plain, coded in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(_ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """A message's parts when it is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("size")))


def _tokens(part: Column) -> Column:
    units = F.create_map(*[F.lit(x) for pair in UNITS_PER_TOKEN.items() for x in pair])
    return F.ceil(F.coalesce(part["size"], F.lit(0)) / F.coalesce(F.get(F.map_values(F.map_filter(
        units, lambda k, _: k == part["kind"])), F.lit(0)), F.lit(1))).cast("bigint")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _placeholder(part: Column, turn: Column, at: Column) -> Column:
    return F.concat(F.lit("<"), escape(part["kind"]), F.lit(" "), (turn + 1).cast("string"), F.lit("."),
                    (at + 1).cast("string"), F.lit(">"))


def format_chats(messages: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation from rows ``conv_id, turn, role, parts``.

    ``segments``: the formatted text in pieces, each with ``loss``, whether it is trained on;
    joined without a separator they are the whole text. ``attachments``: placeholder, kind, ref
    and tokens of each attachment in order. Turns are ordered by ``turn`` (null first), then role
    and parts. Null roles, parts and texts count as empty. A conversation is one output value, so
    it must fit into a task.
    """
    turns = messages.select("conv_id", F.struct(
        F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts")).alias("_m"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("_m")).alias("_turns"))

    def body(m: Column, t: Column) -> Column:
        return F.array_join(F.transform(m["parts"], lambda p, i: F.when(
            _is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(_placeholder(p, t, i))), "")

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("_turns", lambda m, t: F.array(
        piece(F.concat(F.lit("<turn "), escape(m["role"]), F.lit(">")), F.lit(False)),
        piece(body(m, t), m["role"].isin(*learn)),
        piece(F.lit("</turn>\n"), F.lit(False)))))
    attachments = F.flatten(F.transform("_turns", lambda m, t: F.filter(F.transform(
        m["parts"], lambda p, i: F.when(~_is_text(p), F.struct(
            _placeholder(p, t, i).alias("placeholder"), p["kind"].alias("kind"), p["ref"].alias("ref"),
            _tokens(p).alias("tokens")))), lambda a: a.isNotNull())))
    return chats.select("conv_id", segments.alias("segments"), attachments.alias("attachments"))


def formatted(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as array of ``role, text``."""
    pieces = F.split(text, "<turn ")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ">", 1)
        rest = F.substring(piece, F.length(role) + 2, F.length(piece))
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substring_index(rest, "</turn>", 1)).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, to compare with their source."""
    turns = read_turns(F.col("_text"))
    return (chats.select("conv_id", formatted(F.col("segments")).alias("_text"),
                         learned_text(F.col("segments")).alias("_learned"), "attachments")
            .select("conv_id", F.size(turns).cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("_learned").cast("bigint").alias("loss_chars"),
                    F.sha2("_learned", 256).alias("loss_sha256"),
                    F.length("_text").cast("bigint").alias("formatted_chars"),
                    F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"])
                    .alias("attachment_tokens")))
