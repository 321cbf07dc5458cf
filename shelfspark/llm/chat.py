r"""Format conversations of typed content parts for training a chat model.

A turn is written as

    <|turn|>role<|says|>body<|end|>

where the body holds the turn's parts in order, a line break between two: texts
as they are, and one placeholder for each image, audio clip or document. What a placeholder stands
for, and how many tokens it becomes, is listed beside the text. Control
strings inside roles and texts get a backslash after their first character,
one more than they had, so that reading takes exactly one away again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = (
    "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
)
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"
# Starts of control strings, and what follows them: those of this format, and
# the marks that common tokenizers read as the end of a text or instruction.
CONTROLS = ((r"<", r"(\||/?s>)"), (r"\[", r"/?INST\]"))

PATCH_PIXELS = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    for first, rest in CONTROLS:
        text = F.regexp_replace(text, rf"({first})(?=\\*{rest})", r"$1\\")
    return text


def unescape(text: Column) -> Column:
    """Undo escape()."""
    for first, rest in CONTROLS:
        text = F.regexp_replace(text, rf"({first})\\(?=\\*{rest})", "$1")
    return text


class PartVisitor:
    """What each type of content part becomes: its text in the body and its number of tokens.

    Texts have no count here, as that depends on the tokenizer. A part of an
    unknown type is an attachment of one token.
    """

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
        return F.lit("<|image|>"), patches

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(part["seconds"] * TOKENS_PER_SECOND)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), part["pages"] * TOKENS_PER_PAGE

    def other(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|attachment|>"), F.lit(1)

    def visit(self, part: Column) -> Column:
        """The flattened part: (type, body, ref, tokens); an attachment of unknown size counts one token."""
        body, tokens = self.other(part)
        for kind in ("text", "image", "audio", "document"):
            own_body, own_tokens = getattr(self, kind)(part)
            body = F.when(part["type"] == kind, own_body).otherwise(body)
            tokens = F.when(part["type"] == kind, own_tokens).otherwise(tokens)
        return F.struct(
            part["type"].alias("type"), body.alias("body"), part["ref"].alias("ref"),
            F.coalesce(tokens, F.lit(1)).cast("long").alias("tokens"),
        )


def text_parts(text: Column) -> Column:
    """A plain text as the content of a turn."""
    unused = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), F.coalesce(text, F.lit("")), *unused)).cast(PARTS)


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Format turns (conv_id, turn, role, content), one row each.

    `formatted` is the turn's text; joining a conversation's turns in order
    gives the whole conversation. `attachments` lists (type, ref, tokens) of
    the placeholders in order. `loss_start` and `loss_end` bound the part of
    `formatted` that a model is to learn, in characters, and are null for all
    roles but the assistant. A null role or content is an empty one.
    """
    parts = F.transform(F.coalesce("content", F.array().cast(PARTS)), (visitor or PartVisitor()).visit)
    flat = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    body = F.array_join(F.transform("parts", lambda p: p["body"]), "\n")
    learned = F.col("role") == LEARNED_ROLE
    attached = F.filter("parts", lambda p: ~p["type"].eqNullSafe("text"))
    return flat.select(
        "conv_id", "turn", "role", head.alias("head"), body.alias("body"),
        F.transform(attached, lambda p: F.struct(p["type"], p["ref"], p["tokens"])).alias("attachments"),
    ).select(
        "conv_id", "turn", F.concat("head", "body", F.lit(END)).alias("formatted"), "attachments",
        F.when(learned, F.length("head")).alias("loss_start"),
        F.when(learned, F.length("head") + F.length("body")).alias("loss_end"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: role, text and learned text (null where nothing is learned).

    Placeholders stay in the text as they are.
    """
    says, whole = F.instr("formatted", SAYS), F.length("formatted")
    role = F.substring("formatted", F.lit(len(TURN) + 1), says - len(TURN) - 1)
    text = F.substring("formatted", says + len(SAYS), whole - says - len(SAYS) - len(END) + 1)
    learned = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select(
        "conv_id", "turn", unescape(role).alias("role"), unescape(text).alias("text"),
        unescape(learned).alias("learned"), whole.alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts (conv_id, turn, role, text), read them back and sum them up.

    One row for each conversation, with hashes of its turns and of what is
    learned from it. Turns go by number; those with equal numbers by role and
    text. A task reads its conversations turn by turn and holds one at a time,
    so a very long conversation takes time but no memory.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("content"))
    read = read_turns(format_turns(turns))
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return ordered.mapInArrow(_digests, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if conversation is None or row["conv_id"] != conversation["conv_id"]:
                done += [conversation] if conversation else []
                conversation = {
                    "conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(),
                    "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0,
                }
            conversation["n_turns"] += 1
            conversation["turns_sha256"].update(f"{row['role']}\n{row['text']}\n".encode())
            conversation["loss_chars"] += len(row["learned"] or "")
            conversation["loss_sha256"].update((row["learned"] or "").encode())
            conversation["formatted_chars"] += row["formatted_chars"]
        yield _rows(done)
    yield _rows([conversation] if conversation else [])


def _rows(conversations: list[dict]) -> pa.RecordBatch:
    kinds = {"turns_sha256": pa.string(), "loss_sha256": pa.string()}
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    columns = [[c[n].hexdigest() if n in kinds else c[n] for c in conversations] for n in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)], list(names)
    )
