"""Chat turns as one token sequence with a loss mask.

Role and text of each turn are encoded by themselves, and reserved ids beyond
the vocabulary are put between them: turn, role, says, text, end. No text can
produce such an id. Should it hold the control strings that stand for the ids
in the written form, they are escaped: backslashes before a control string, or
at the end of a text, are doubled and one more goes before the control string.
The loss mask covers the tokens of assistant texts.

Defined results: a missing role or text is empty; turns without a number come
first; repeated rows are repeated turns; turns of equal number are in order of
role and text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

TURN, SAYS, END = "<turn>", "<says>", "</turn>"
CONTROLS = (TURN, SAYS, END)
_CONTROL = "|".join(map(re.escape, CONTROLS))
_TO_ESCAPE = re.compile(rf"(\\*)({_CONTROL}|\Z)")
_ESCAPED = re.compile(rf"(\\+)({_CONTROL}|\Z)")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\\" * (len(m[1]) // 2) + m[2], text)


@cache
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _encode(definition: str, trained_role: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        turn, says, end = (np.array([tokenizer.get_vocab_size() + i]) for i in range(len(CONTROLS)))
        for batch in batches:
            roles, texts = (c.to_pylist() for c in batch.columns[-2:])
            encoded = tokenizer.encode_batch([escape(s) for s in (*roles, *texts)], add_special_tokens=False)
            tokens, masks = [], []
            for role, head, body in zip(roles, encoded, encoded[len(roles) :], strict=False):
                parts = [turn, np.array(head.ids, int), says, np.array(body.ids, int), end]
                edges = np.cumsum([len(p) for p in parts])
                tokens.append(np.concatenate(parts).astype(np.int32))
                place = np.arange(edges[-1])
                masks.append((place >= edges[2]) & (place < edges[3]) & (role == trained_role))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tokens, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                [*batch.schema.names, "tokens", "mask"],
            )

    return run


def format_conversations(turns: DataFrame, tokenizer_file: str, trained_role: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) with a tokenizer's JSON file.

    Every turn is encoded on its own, wherever it lies; only the finished
    tokens of a conversation meet. Returns conv_id, tokens and loss_mask.
    """
    definition = Path(tokenizer_file).read_text()
    filled = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    encoded = filled.mapInArrow(
        _encode(definition, trained_role),
        "conv_id long, turn long, role string, text string, tokens array<int>, mask array<boolean>",
    )
    in_order = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "tokens", "mask")))
    return (
        encoded.groupBy("conv_id")
        .agg(in_order.alias("turns"))
        .select("conv_id", F.flatten("turns.tokens").alias("tokens"), F.flatten("turns.mask").alias("loss_mask"))
    )


def _decode(definition: str):
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("trained", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        size = tokenizer.get_vocab_size()
        for batch in batches:
            turns, written = [], []
            for tokens, mask in zip(batch.column(1), batch.column(2), strict=True):
                ids = tokens.values.to_numpy()
                trained = mask.values.to_numpy(zero_copy_only=False)
                marks = np.flatnonzero(ids >= size)
                pieces = tokenizer.decode_batch(
                    [ids[a + 1 : b].tolist() for a, b in zip(marks, [*marks[1:], len(ids)], strict=True)],
                    skip_special_tokens=False,
                )
                written.append("".join(CONTROLS[ids[m] - size] + p for m, p in zip(marks, pieces, strict=True)))
                said = np.flatnonzero(ids[marks] == size + CONTROLS.index(SAYS))
                turns.append(
                    [
                        {
                            "role": unescape(pieces[i - 1]),
                            "text": unescape(pieces[i]),
                            "trained": bool(trained[marks[i] + 1 : marks[i + 1]].any()),
                        }
                        for i in said
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, kind), pa.array(written, pa.string())], ["conv_id", "turns", "written"]
            )

    return run


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Turn formatted conversations into text again.

    Returns conv_id, turns (role, text and whether the loss mask covers the
    text) and written, the whole conversation with its control strings.
    """
    definition = Path(tokenizer_file).read_text()
    return formatted.select("conv_id", "tokens", "loss_mask").mapInArrow(
        _decode(definition),
        "conv_id long, turns array<struct<role:string,text:string,trained:boolean>>, written string",
    )


def conversation_digests(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format conversations, read them back and digest what was read."""
    back = read_back(format_conversations(turns, tokenizer_file), tokenizer_file)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return back.withColumn("loss", loss).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("written").cast("long").alias("formatted_chars"),
    )
