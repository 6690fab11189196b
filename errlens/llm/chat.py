"""Chat conversations as training text, with shared beginnings stored once.

Conversations that begin with the same turns share a path in a prefix tree. The tree is
written depth-first as one stream of tokens: each distinct turn once, after the
turns before it. Every turn has the position id of its first token, counted from
the start of its conversation, and knows which earlier stretches of the stream it
attends to, those of its ancestors. A model trained on the stream sees for
each turn what it would see in the whole conversation.

A conversation is a list of stretches too. A new stretch begins only where conversations
part, so a long conversation that nobody shares is a single one.

The template writes a turn as ``<s>role``, a line feed, the text and ``</s>``; texts of
anyone but the assistant stand between ``[INST]`` and ``[/INST]``. Control strings
inside texts and roles get a backslash, which reading takes away again. The
loss falls on the assistant's texts alone.

Defined cases: null texts and roles count as empty; rows of one conversation
with equal turn numbers, nulls first, follow by role and text, and repeated ones are all kept;
rows without a conv_id are one conversation; equal conversations share all their turns;
an empty table gives an empty stream; further columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from errlens.operators.ranking import global_rank, prefix_count

from .tables import settle
from .workers import in_small_batches, map_batches

ASSISTANT = "assistant"
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
TURN = re.compile(r"<s>(.*?)\n(?:\[INST\] (.*) \[/INST\]|(.*))</s>", re.S)
# Long texts are encoded in parts of this many characters.
ENCODED_CHARS = 50_000
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _one_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the escaped text, and what follows it."""
    if role == ASSISTANT:
        return f"<s>{role}\n", escape(text), "</s>"
    return f"<s>{_one_line(role)}\n[INST] ", escape(text), " [/INST]</s>"


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, asked, answered = TURN.fullmatch(formatted).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(answered if asked is None else asked)


class Tokens:
    """Token ids of texts as 32-bit integers, and back."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        parts = [text[i:i + ENCODED_CHARS] for i in range(0, len(text), ENCODED_CHARS)]
        return b"".join(np.array(self.encoding.encode_ordinary(part), "<u4").tobytes() for part in parts)

    def decode(self, ids: bytes) -> str:
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()).decode()


@lru_cache(maxsize=1)
def _tokens(ranks_path: str) -> Tokens:
    return Tokens(ranks_path)


def _default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


FORMATTED = pa.schema([("conv", pa.string()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                       ("position", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("loss_from", pa.int64()), ("loss_to", pa.int64())])


def format_turns(turns: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Every turn with its token ids, its place in the conversation, and the node of the tree that it is.

    A node is named by a digest of the turn and of the node before it, so equal
    beginnings have equal nodes. Conversations pass by row after row, however long.
    """
    path = ranks_path or _default_ranks()

    def write(batches):
        tokens, conv, depth, position, node = _tokens(path), None, 0, 0, b""
        for batch in batches:
            for part in in_small_batches(batch, "text"):
                rows = []
                for row in part.to_pylist():
                    if row["conv"] != conv:
                        conv, depth, position, node = row["conv"], 0, 0, b""
                    pieces = format_turn(row["role"], row["text"])
                    before, text, after = map(tokens.encode, pieces)
                    parent, node = node, blake2b(node + "".join(pieces).encode(), digest_size=16).digest()
                    start, stop = len(before) // 4, (len(before) + len(text)) // 4
                    ids = before + text + after
                    rows.append((conv, depth, node, parent, position, len(ids) // 4, ids, start,
                                 stop if row["role"] == ASSISTANT else start))
                    depth, position = depth + 1, position + len(ids) // 4
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FORMATTED.types)], schema=FORMATTED)

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    ordered = (turns.select(text("conv_id").alias("conv"), "turn", text("role"), text("text"))
               .repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").drop("turn"))
    return map_batches(ordered, write, "conv string, depth long, node binary, parent binary, position long, length long, "
                                       "ids binary, loss_from long, loss_to long")


@dataclass
class ChatTree:
    """``turns``: each distinct turn with start (its place in the stream), position (the
    position id of its first token), ids, the tokens loss_from to loss_to that count
    for the loss, stretch (where its stretch begins), and on the first turn of a
    stretch ``attends``, the earlier stretches it sees. Later turns also see their own stretch.

    ``conversations``: conv_id and spans, the stretches that make up the conversation.
    """

    turns: DataFrame
    conversations: DataFrame


def _branches(rows: DataFrame) -> DataFrame:
    """Nodes that begin a stretch: the roots, and nodes that not all conversations of their parent go on to."""
    nodes = settle(rows.groupBy("node", "parent").agg(F.count("*").alias("n")), "nodes")
    likeliest = nodes.groupBy("parent").agg(F.max_by("node", "n").alias("child"), F.max("n").alias("child_n"))
    goes_on = (likeliest.join(nodes.select(F.col("node").alias("parent"), "n"), "parent")
               .where("n = child_n").select(F.col("child").alias("node")))
    return nodes.join(goes_on, "node", "left_anti").select("node")


def build_tree(turns: DataFrame, ranks_path: str | None = None) -> ChatTree:
    """Format conversations (conv_id, turn, role, text) and merge what they share."""
    rows = settle(format_turns(turns, ranks_path), "formatted_turns")
    starts = settle(_branches(rows), "stretches")
    branches = settle(rows.select("conv", "depth", "node", "position").join(starts, "node"), "branches")

    # Conversations in the order of their branches: those that share turns are neighbours.
    # With R rows, a conversation has at most sqrt(2 R) branches, as each needs another conversation that long.
    paths = branches.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("path"))
    order = settle(global_rank(paths, [F.col("path.node"), F.col("conv")]).select("conv", "rank"), "conversation_order")

    # Each turn is written with the first conversation that has it.
    ranked = rows.join(order, "conv")
    owned = ranked.groupBy("node").agg(F.min("rank").alias("owner"), F.first("depth").alias("depth"), F.first("length").alias("length"))
    placed = settle(prefix_count(owned, [F.asc("owner"), F.asc("depth")], "length", "start").select("node", "owner", "start"), "placed_turns")

    lengths = rows.groupBy("conv").agg(F.sum("length").alias("total"))
    spans = F.transform("b", lambda x, i: F.struct(x["start"].alias("start"), (
        x["start"] + F.coalesce(F.get("b", i + 1)["position"], F.col("total")) - x["position"]).alias("stop")))
    conversations = settle(branches.join(placed, "node").groupBy("conv")
                           .agg(F.array_sort(F.collect_list(F.struct("position", "start"))).alias("b"))
                           .join(lengths, "conv").join(order, "conv").select("conv", "rank", spans.alias("spans")), "conversations")

    first = starts.withColumn("first", F.lit(True))
    attends = (placed.join(first, "node").join(conversations.select(F.col("rank").alias("owner"), "spans"), "owner")
               .select("node", "first", F.filter("spans", lambda s: s["start"] < F.col("start")).alias("attends")))
    so_far = Window.partitionBy("owner").orderBy("start")
    stream = (ranked.withColumnRenamed("rank", "owner").join(placed, ["node", "owner"]).join(attends, "node", "left")
              .withColumn("stretch", F.last(F.when(F.col("first"), F.col("start")), ignorenulls=True).over(so_far))
              .select("start", "position", "ids", "loss_from", "loss_to", "stretch", "attends"))
    return ChatTree(settle(stream, "chat_stream"),
                    conversations.select(F.nullif("conv", F.lit("")).cast("long").alias("conv_id"), "spans"))


def read_turns(tree: ChatTree, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to the turns of whole conversations, read from the stream by
    their spans. It gets batches of conv_id, ids, loss_from and loss_to, in order."""
    spans = tree.conversations.select("conv_id", F.explode("spans.start").alias("stretch"))
    rows = (spans.join(tree.turns.select("stretch", "position", "ids", "loss_from", "loss_to"), "stretch")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position"))
    return map_batches(rows.select("conv_id", "ids", "loss_from", "loss_to"), function, schema)


class _Digests:
    """What is known of one conversation while its turns pass by."""

    def __init__(self, conv_id: int | None):
        self.row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        self.turns, self.loss = sha256(), sha256()

    def add(self, formatted: str, under_loss: str) -> None:
        role, text = parse_turn(formatted)
        learned = unescape(under_loss)
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        for name, more in (("n_turns", 1), ("loss_chars", len(learned)), ("formatted_chars", len(formatted))):
            self.row[name] += more

    def finish(self) -> dict:
        return self.row | {"turns_sha256": self.turns.hexdigest(), "loss_sha256": self.loss.hexdigest()}


def conversation_digests(tree: ChatTree, ranks_path: str | None = None) -> DataFrame:
    """Per conversation, read back from the stream: number of turns, and length and
    digest of its turns, of the text under the loss and of the formatted text."""
    path = ranks_path or _default_ranks()
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, now = _tokens(path), None
        for batch in batches:
            done = []
            for conv_id, ids, start, stop in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or conv_id != now.row["conv_id"]:
                    done += [now.finish()] if now else []
                    now = _Digests(conv_id)
                now.add(tokens.decode(ids), tokens.decode(ids[4 * start:4 * stop]))
            yield pa.RecordBatch.from_pylist(done, schema)
        if now:
            yield pa.RecordBatch.from_pylist([now.finish()], schema)

    return read_turns(tree, digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                    "formatted_chars long")
