"""Chat conversations as training text, with typed content parts and a loss mask.

A message is a list of parts: text, images, audio and documents.  A visitor
goes through them and flattens them into one text: texts are escaped,
attachments become placeholders, and what they refer to is recorded with the
tokens they will expand to.  Turns
are marked as in

    <|im_start|>user
    Hello<|im_end|>

Every ``<|`` inside a text gets a backslash between its two characters, and
one more where there are some already, so a text can't close its turn or open
another, and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: Tokens for each unit of an attachment: a tile of an image, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PART_TYPE = "struct<type:string,text:string,ref:string,units:int>"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def visited_text(parts: Column) -> Column:
    """The text that stands for all parts; parts of unknown types count as text.

    Neighbouring texts are joined before they are escaped, so a control string
    can't come together from the ends of two parts.
    """
    def visit(seen: Column, part: Column) -> Column:
        text = F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))
        attached = F.concat(seen["done"], escape(seen["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        return F.when(part["type"].isin(*TOKENS_PER_UNIT), F.struct(attached.alias("done"), F.lit("").alias("text"))).otherwise(
            F.struct(seen["done"].alias("done"), text.alias("text")))

    begin = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, begin, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def attachments(parts: Column) -> Column:
    """type, ref and tokens of the parts that are not text, in order."""
    tokens = F.create_map(*[F.lit(x) for item in TOKENS_PER_UNIT.items() for x in item])
    others = F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT))
    return F.transform(
        others,
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), (tokens[p["type"]] * F.coalesce(p["units"], F.lit(1))).alias("tokens")),
    )


def text_parts(text: Column) -> Column:
    """A message that is one text; null is an empty text."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))
    return F.array(part.cast(PART_TYPE))


def format_conversations(messages: DataFrame) -> DataFrame:
    """conv_id, n_turns, formatted, loss_spans, attachments, attachment_tokens from conv_id, turn, role and parts.

    A conversation is a row, its messages ordered by turn; messages that share
    a turn are ordered by role and content, and repeated ones are kept.
    ``loss_spans`` has the start and length, in characters of ``formatted``,
    of every text of the assistant.  Roles are written URL-encoded, which
    leaves plain words as they are; a null role is an empty one.  Messages
    without a conv_id form one conversation.  Other columns are ignored.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    content = visited_text(F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>")))
    shown = messages.select("conv_id", "turn", role.alias("role"), content.alias("content"), attachments(F.col("parts")).alias("attached"))
    head = F.concat(F.lit(START), F.col("role"), F.lit("\n"))
    shown = shown.withColumn("block", F.concat(head, "content", F.lit(f"{END}\n")))
    in_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    rows = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = shown.withColumn("place", F.row_number().over(in_turn)).withColumn(
        "start", F.sum(F.length("block")).over(rows) - F.length("block") + F.length(head)
    )
    turn = F.struct("place", "block", "role", "start", F.length("content").alias("length"), "attached")
    turns = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    trained = F.filter("turns", lambda t: t["role"] == TRAINED_ROLE)
    attached = F.flatten(F.transform(F.filter("turns", lambda t: t["attached"].isNotNull()), lambda t: t["attached"]))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["block"]), "").alias("formatted"),
        F.transform(trained, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """role and text of every turn of a formatted conversation; placeholders of attachments stay in the text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    return F.transform(
        blocks,
        lambda b: F.struct(
            F.url_decode(F.substring_index(F.substring(b, len(START) + 1, 2**30), "\n", 1)).alias("role"),
            unescape(F.regexp_replace(b, r"\A[^\n]*\n", "")).alias("text"),
        ),
    )


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text-only conversations (conv_id, turn, role, text) and sum up what is read back from the output.

    conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
