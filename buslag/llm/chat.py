"""Format conversations into training windows with a token budget.

Turns are laid end to end by prefix sums of the tokens they take in the template, and the sum before a turn says
which window it starts in.  Every window begins with the conversation's system turn and
repeats a limited stretch of the turns before it; only assistant text that is new in the
window is a target, so each one is learned once.  Windows end between turns.  They keep to
the budget unless a single turn is longer than its share, which is marked.

Sums are taken per range of sorted turns and carried from range to range, so a very long
conversation is spread over many tasks.

The template marks turns with ``<|im_start|>role`` and ``<|im_end|>``.  Inside roles and
texts every ``<|`` is written ``<||``, so control strings there stay ordinary text, and
reading turns each ``<||`` back.

A null role or text is empty.  Turns with an equal number are ordered by role and text and
all kept; turns without a number come first.  ``conv_id`` must not be null.  Other columns
are ignored, and an empty table gives no windows.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buslag.llm.wordids import piece_encoder
from buslag.session import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
ROLE_BREAK = "<|n"  # a line break inside a role; no escaped text holds this
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def turn_parts(role: str, text: str) -> tuple[str, str]:
    """A turn as its window holds it: the opening line and the escaped text, which ``END`` follows."""
    return f"{START}{escape(role).replace(chr(10), ROLE_BREAK)}\n", escape(text)


def _measure(tokenizer: str):
    def measure(batches):
        encoder, shard = piece_encoder(tokenizer), TaskContext.get().partitionId()
        conv, before, place = None, 0, 0
        for batch in batches:
            sizes, befores, places = [], [], []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conv:
                    conv, before, place = conv_id, 0, 0
                sizes.append(len(encoder.text("".join(turn_parts(role, text)) + END)) // 4)
                befores.append(before)
                places.append(place)
                before, place = before + sizes[-1], place + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("role"), batch.column("text"), pa.array([shard] * len(batch), pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (sizes, befores, places))],
                ["conv_id", "role", "text", "shard", "tokens", "before", "place"])
    return measure


def _format(batches):
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, size, spans = [], 0, []
            for turn in row["turns"]:
                head, body = turn_parts(turn["role"], turn["text"])
                if turn["role"] == "assistant" and not turn["repeated"]:
                    spans.append({"start": size + len(head), "length": len(body)})
                text += [head, body, END]
                size += len(head) + len(body) + len(END)
            rows.append({"conv_id": row["conv_id"], "window": row["window"], "text": "".join(text), "loss": spans,
                         "n_repeated": sum(t["repeated"] for t in row["turns"]), "n_tokens": sum(t["tokens"] for t in row["turns"])})
        yield pa.RecordBatch.from_pylist(rows, WINDOW_SCHEMA)


WINDOW_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))), ("n_repeated", pa.int32()), ("n_tokens", pa.int64())])


def chat_windows(conversations: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """``conv_id, window, text, loss, n_repeated, n_tokens, over_budget``.

    ``loss`` lists the targets' places in ``text`` by character; the first ``n_repeated``
    turns were in an earlier window.
    """
    step = (budget - history) // 2  # leaves room for the system turn and for the last turn to run over
    shards = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    measured = materialize(
        turns.repartitionByRange(shards, "conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_measure(tokenizer), "conv_id long, role string, text string, shard int, tokens long, before long, place long"))

    earlier = Window.partitionBy("conv_id").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    carried = (measured.groupBy("conv_id", "shard").agg(F.sum("tokens").alias("_t"), F.count("*").alias("_n"))
               .select("conv_id", "shard", F.sum("_t").over(earlier).alias("_tokens"), F.sum("_n").over(earlier).alias("_turns"))
               .filter("_turns > 0"))  # at most one conversation runs on into each shard
    laid = (measured.join(F.broadcast(carried), ["conv_id", "shard"], "left")
            .withColumn("start", F.col("before") + F.coalesce("_tokens", F.lit(0)))
            .withColumn("place", F.col("place") + F.coalesce("_turns", F.lit(0)))
            .withColumn("own", F.expr(f"start div {step}")))

    turn = F.struct("place", "role", "text", "tokens", (F.col("window") > F.col("own")).alias("repeated"))
    windows = (laid.withColumn("window", F.explode(F.sequence("own", F.expr(f"(start + {history}) div {step}"))))
               .groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
               .filter(F.exists("turns", lambda t: ~t["repeated"])))
    system = laid.filter("place = 0 and role = 'system'").select(
        "conv_id", F.array(F.struct("place", "role", "text", "tokens", F.lit(True).alias("repeated"))).alias("_system"))
    whole = windows.join(system, "conv_id", "left").withColumn(
        "turns", F.when(F.col("_system").isNotNull() & (F.col("turns")[0]["place"] > 0), F.concat("_system", "turns")).otherwise(F.col("turns")))
    return (whole.select("conv_id", "window", "turns").mapInArrow(
        _format, "conv_id long, window long, text string, loss array<struct<start:int,length:int>>, n_repeated int, n_tokens long")
        .withColumn("over_budget", F.col("n_tokens") > budget))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted window."""
    return [(unescape(role.replace(ROLE_BREAK, "\n")), unescape(body)) for role, body in _TURN.findall(text)]


def _digest(batches):
    def row():
        return {"conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    conv, n = None, 0
    for batch in batches:
        done = []
        for window in batch.to_pylist():
            if window["conv_id"] != conv:
                if n:
                    done.append(row())
                conv, n, chars, loss_chars = window["conv_id"], 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for role, body in read_turns(window["text"])[window["n_repeated"]:]:
                turns.update(f"{role}\n{body}\n".encode())
                n += 1
            for span in window["loss"]:
                target = unescape(window["text"][span["start"]:span["start"] + span["length"]])
                loss.update(target.encode())
                loss_chars += len(target)
            chars += len(window["text"])
        yield pa.RecordBatch.from_pylist(done, DIGEST_SCHEMA)
    if n:
        yield pa.RecordBatch.from_pylist([row()], DIGEST_SCHEMA)


DIGEST_SCHEMA = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                           ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and of its targets, as its windows hold them.

    A digest is sequential by nature: a conversation's windows pass one task in order, one at a time.
    """
    return (windows.select("conv_id", "window", "text", "loss", "n_repeated").repartition("conv_id")
            .sortWithinPartitions("conv_id", "window")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def write_windows(spark: SparkSession, windows: DataFrame, path: str) -> DataFrame:
    """Store the windows as Parquet and return what was stored."""
    windows.write.parquet(path)
    return spark.read.parquet(path)
