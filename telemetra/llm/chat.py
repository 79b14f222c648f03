"""Chat formatting: typed message parts to one training text per conversation.

Every turn becomes ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line
feed. A part is visited by its kind: text is written out, anything else leaves
a placeholder such as ``<|image|>`` in its place and an entry in the list of
attachments with the number of tokens that the model will expand it to.

Control strings can't be forged: each ``<`` of a role or text is written as
``<\\``, so ``<|`` only ever starts a marker of the template, and dropping that
backslash gives the original back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.columns import text_of

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

PARTS = ("array<struct<kind:string,text:string,ref:string,"
         "width:int,height:int,seconds:double,pages:int>>")


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_parts(text: Column) -> Column:
    """The parts of a message that is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast(
        "array<struct<kind:string,text:string>>")


def _fields(messages: DataFrame) -> set[str]:
    return set(messages.schema["parts"].dataType.elementType.names)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def format_chats(messages: DataFrame, patch: int = 28, audio_rate: float = 25.0,
                 page_tokens: int = 1024, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per ``conv_id`` of messages (conv_id, turn, role, parts).

    ``parts`` is an array of structs with a ``kind`` (text, image, audio,
    document) and any of the fields in :data:`PARTS`; ``text`` is required.
    An image takes one token for each ``patch`` x ``patch`` pixels, audio
    ``audio_rate`` tokens a second, a document ``page_tokens`` a page, and
    each at least one, as does any other kind.

    Returns conv_id, n_turns, formatted, ``mask`` (per turn: ``skip``
    characters of the template, then ``chars`` of content, and whether the
    content is ``trained`` on), ``attachments`` (turn, part, kind, ref,
    tokens, in order) and ``expanded_tokens``, their sum.

    Turns are ordered by ``turn``, nulls first, then role and content, so
    repeated rows stay, next to each other. Null roles, texts and parts are
    empty; other columns are ignored; no rows give no rows. A conversation is
    one text, so it has to fit in a task's memory.
    """
    fields = _fields(messages)

    def field(part: Column, name: str, kind: str) -> Column:
        return part[name] if name in fields else F.lit(None).cast(kind)

    def tokens(part: Column) -> Column:
        patches = [F.ceil(field(part, side, "int") / patch) for side in ("width", "height")]
        size = (F.when(part["kind"] == "image", patches[0] * patches[1])
                .when(part["kind"] == "audio", F.ceil(field(part, "seconds", "double") * audio_rate))
                .when(part["kind"] == "document", field(part, "pages", "int") * page_tokens))
        return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")

    def visit(part: Column) -> Column:
        known = F.when(part["kind"].isin("image", "audio", "document"), part["kind"])
        marker = F.concat(F.lit("<|"), F.coalesce(known, F.lit("attachment")), F.lit("|>"))
        return F.when(_is_text(part), escape(text_of(part["text"]))).otherwise(marker)

    def attachment(part: Column, at: Column) -> Column:
        return F.when(~_is_text(part), F.struct(
            at.cast("int").alias("part"), part["kind"].alias("kind"),
            field(part, "ref", "string").alias("ref"), tokens(part).alias("tokens")))

    parts = F.filter("parts", lambda p: p.isNotNull())
    role = text_of("role")
    turns = messages.select(
        "conv_id",
        F.struct(
            F.col("turn"), role.alias("role"),
            F.coalesce(F.array_join(F.transform(parts, visit), ""), F.lit("")).alias("content"),
            F.coalesce(F.filter(F.transform(parts, attachment), lambda a: a.isNotNull()),
                       F.array()).alias("attachments")).alias("turn"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def head(turn: Column) -> Column:
        return F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR))

    attachments = F.flatten(F.transform("turns", lambda t: F.transform(
        t["attachments"], lambda a: F.struct(
            t["turn"].alias("turn"), a["part"].alias("part"), a["kind"].alias("kind"),
            a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(
            head(t), t["content"], F.lit(END + "\n"))), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            F.char_length(head(t)).alias("skip"), F.char_length(t["content"]).alias("chars"),
            (t["role"] == trained_role).alias("trained"))).alias("mask"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"),
                    lambda total, a: total + a["tokens"]).alias("expanded_tokens"))


def _pieces(formatted: Column) -> Column:
    """What follows each start marker."""
    return F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.length(formatted) + 1)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), unescaped."""
    return F.transform(_pieces(formatted), lambda piece: F.struct(
        unescape(F.substring_index(piece, SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, SEPARATOR, -1), END, 1)).alias("text")))


def trained_texts(formatted: Column, mask: Column) -> Column:
    """The unescaped texts that the mask marks as trained on, in order."""
    texts = F.zip_with(_pieces(formatted), mask, lambda piece, m: F.when(
        m["trained"], unescape(piece.substr(m["skip"] - len(START) + 1, m["chars"]))))
    return F.filter(texts, lambda t: t.isNotNull())


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and digest what the output reads back as.

    Takes conv_id, turn, role, text. Per conversation: the digest of all turns
    (role, line feed, text, line feed each), the length and digest of the text
    under the loss mask, the length of the formatted text, and that text.
    """
    chats = format_chats(conversations.select(
        "conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(trained_texts(F.col("formatted"), F.col("mask")), "")
    return (chats.withColumn("trained", trained).select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "formatted"))
