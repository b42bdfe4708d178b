"""Chat transcripts as training text, with typed content parts and a loss mask.

A message is a list of parts: text, image, audio or document. Text is kept, other parts become
placeholders in their order, and what they refer to and how many tokens they will take is
recorded beside the text. Control strings inside texts are escaped, so a user cannot forge a
turn, and can be restored exactly. Only built-in column functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
PLACEHOLDER = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Strings that some chat template gives a meaning; none of them is left as it is in a text.
CONTROL = [OPEN, CLOSE, LINE, *PLACEHOLDER.values(), "<|endoftext|>", "<|system|>", "<|user|>",
           "<|assistant|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

PART = ("struct<type: string, text: string, ref: string, width: int, height: int, "
        "seconds: double, pages: int>")
PATCH = 28              # an image takes one token per patch of 28 by 28 pixels
AUDIO_RATE = 25         # tokens per second of sound
PAGE_TOKENS = 256       # tokens per page of a document


def _control_patterns(marks: str) -> list[str]:
    """For each first character: that character, ``marks``, and a look at what must follow."""
    return [f"({re.escape(c)}\\\\*){marks}(?=" + "|".join(
        re.escape(x[1:]) for x in CONTROL if x[0] == c) + ")" for c in sorted({x[0] for x in CONTROL})]


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string; those that already
    have some there get one more, so that ``unescape`` restores every text."""
    for pattern in _control_patterns(""):
        text = F.regexp_replace(text, pattern, r"$1\\")
    return text


def unescape(text: Column) -> Column:
    for pattern in _control_patterns(r"\\"):
        text = F.regexp_replace(text, pattern, "$1")
    return text


def _media_tokens(part: Column) -> Column:
    tiles = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    return F.coalesce(F.when(part["type"] == "image", tiles)
                      .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_RATE))
                      .when(part["type"] == "document", part["pages"].cast("long") * PAGE_TOKENS),
                      F.lit(0)).cast("long")


def flatten_parts(parts: Column) -> Column:
    """Struct of text (escaped, with placeholders), and attachments in the order of these.

    An attachment tells type, ref and tokens (0 if its size is unknown). Parts of other types and
    null parts are taken as text; null text is empty, and so is a null list. Texts that follow each
    other are escaped as one, so that no control string can be put together from several parts.
    """
    parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    shown = F.create_map(*[F.lit(x) for kv in PLACEHOLDER.items() for x in kv])
    is_media = lambda p: F.coalesce(p["type"].isin(*PLACEHOLDER), F.lit(False))
    media = F.filter(parts, is_media)
    texts = F.transform(parts, lambda p: F.coalesce(p["text"], F.lit("")))
    places = F.array_compact(F.transform(parts, lambda p, i: F.when(is_media(p), i + 1)))
    # each run of texts lies between two attachments, or one of them and an end of the list
    runs = F.arrays_zip(F.concat(F.array(F.lit(0)), places).alias("after"),
                        F.concat(places, F.array(F.size(parts) + 1)).alias("before"))

    def run(r: Column) -> Column:
        text = F.array_join(F.slice(texts, r["after"] + 1, r["before"] - r["after"] - 1), "")
        return F.concat(F.when(r["after"] > 0, shown[F.get(parts, r["after"] - 1)["type"]]).otherwise(""), escape(text))
    return F.struct(
        F.array_join(F.transform(runs, run), "").alias("text"),
        F.transform(media, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                              _media_tokens(p).alias("tokens"))).alias("attachments"))


def text_parts(text: Column) -> Column:
    """A message that holds one text."""
    sizes = [F.lit(None).cast(t).alias(n) for n, t in (
        ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *sizes))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conv_id: formatted, loss, attachments and media_tokens.

    ``turns`` has conv_id, turn, role and parts (see ``PART``). Turns stand in the order of turn,
    then role and content; repeated rows are repeated turns. ``loss`` lists the spans, in code
    points with the end exclusive, of the texts of role ``learn_from``. A null role is empty.
    """
    flat = flatten_parts(F.col("parts"))
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", LINE)
    rows = turns.select("conv_id", "turn", role.alias("role"), flat.alias("flat")).select(
        "conv_id", F.struct("turn", "role", F.col("flat.text").alias("text"),
                            F.col("flat.attachments").alias("attachments")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    head = lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"))
    tail = f"{CLOSE}\n"
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def step(seen: Column, t: Column) -> Column:
        start = seen["at"] + F.char_length(head(t))
        end = start + F.char_length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(tail)).alias("at"),
                        F.when(t["role"] == learn_from, F.concat(seen["loss"], span))
                        .otherwise(seen["loss"]).alias("loss"))

    attachments = F.flatten("turns.attachments")
    return talks.select(
        "conv_id",
        F.concat_ws("", F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(tail)))).alias("formatted"),
        F.aggregate("turns", F.struct(F.lit(0).cast("long").alias("at"), none.alias("loss")),
                    step, lambda seen: seen["loss"]).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("media_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, with escapes undone."""
    turns = F.split(formatted, re.escape(OPEN), -1)
    turns = F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0)))

    def read(t: Column) -> Column:
        line = F.instr(t, "\n")
        text = F.substring(t, line + 1, F.char_length(t) - line - len(CLOSE) - 1)
        role = F.regexp_replace(F.substring(t, F.lit(1), line - 1), re.escape(LINE), "\n")
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, with escapes undone."""
    return F.concat_ws("", F.transform(loss, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read the result back.

    Returns per conv_id the number of turns, the digest of all roles and texts, the length and
    digest of the text that a model learns from, and the formatted length.
    """
    out = format_conversations(turns.select("conv_id", "turn", "role",
                                            text_parts(F.col("text")).alias("parts")))
    out = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                     read_loss(F.col("formatted"), F.col("loss")).alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
