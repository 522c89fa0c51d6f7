"""Chat conversations as training text with a loss mask.

A conversation is rendered as ``<mark>role<mark>text`` per turn, where the
mark is a special token of the tokenizer: no token crosses it. Control strings
inside texts are escaped reversibly. The rendered text is encoded once, with
offsets; the tokens of the assistant's turns are then found by binary search
of the turns' spans in the sorted token ends.

Long conversations are streamed in stretches of whole turns. A mark ends every
token, so the stretches' tokens are those of the whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.ordering import task_count

MARK = "<|endoftext|>"
LEARNED_ROLE = "assistant"
STRETCH_CHARS = 1 << 20
RESULT = "conv_id bigint, stretch int, text string, ids array<int>, ends array<int>, mask binary"


def escape(text: str) -> str:
    """A form of ``text`` without ``<|``, which starts every control string."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns and the span of each turn's text."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escape(role)}{MARK}", escape(text)
        out += [head, body]
        spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body)
    return "".join(out), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered text."""
    parts = [unescape(x) for x in text.split(MARK)[1:]]
    return list(zip(parts[::2], parts[1::2]))


def loss_texts(text: str, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The unescaped text of each run of masked tokens. Token i reaches from
    the end of token i - 1 to its own end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
    reach = np.concatenate([[0], ends])
    return [unescape(text[reach[a] : reach[b]]) for a, b in zip(edges[::2], edges[1::2])]


@lru_cache(maxsize=2)
def _tokenizer(digest: str, definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _formatted(turns: list[tuple[str, str]], tokenizer: Tokenizer) -> tuple[str, list[int], np.ndarray, np.ndarray]:
    text, spans = render(turns)
    encoded = tokenizer.encode(text, add_special_tokens=False)
    ends = np.maximum.accumulate(np.array([b for _, b in encoded.offsets], np.int32))
    mask = np.zeros(len(ends), np.uint8)
    learned = np.array([s for s, (role, _) in zip(spans, turns) if role == LEARNED_ROLE and s[0] < s[1]], np.int64).reshape(-1, 2)
    first, last = np.searchsorted(ends, learned[:, 0], side="right"), np.searchsorted(ends, learned[:, 1], side="left")
    for a, b in zip(first, last):
        # a character cut into several tokens ends them all at the same place
        mask[a : np.searchsorted(ends, ends[b], side="right")] = 1
    return text, encoded.ids, ends, mask


def format_conversations(rows: DataFrame, definition: str) -> DataFrame:
    """Render, encode and mask every conversation of ``rows`` (conv_id, turn,
    role, text).

    Returns one row per stretch of a conversation, about a million characters
    each: the rendered text, token ids, the end of each token in it, and one
    byte per token that is 1 where the loss counts. Turns follow ``turn``,
    then role and text; a null role or text is empty. Repeated rows are
    repeated turns; other columns are ignored.
    """
    shared = rows.sparkSession.sparkContext.broadcast(definition)
    digest = hashlib.sha256(definition.encode()).hexdigest()
    plain = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = plain.repartition(task_count(rows), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(digest, shared.value)
        for conv, number, turns in _stretches(batches):
            text, ids, ends, mask = _formatted(turns, tokenizer)
            row = [conv, number, text, ids, ends.tolist(), mask.tobytes()]
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["conv_id", "stretch", "text", "ids", "ends", "mask"])

    return ordered.mapInArrow(run, RESULT)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[tuple[str, str]]]]:
    """Conversations cut into runs of turns of limited size."""
    conv, number, turns, size = None, 0, [], 0
    for batch in batches:
        for c, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text"))):
            if turns and (c != conv or size > STRETCH_CHARS):
                yield conv, number, turns
                number, turns, size = (number + 1 if c == conv else 0), [], 0
            conv = c
            turns.append((role, text))
            size += len(text)
    if turns:
        yield conv, number, turns


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read from their text and mask alone:
    conv_id, n_turns, turns_sha256 (of role, line break, text and line break
    of each turn), loss_chars and loss_sha256 (of all text under the mask) and
    formatted_chars. Stretches are digested one after another."""
    ordered = formatted.select("conv_id", "stretch", "text", "ends", "mask").repartition(task_count(formatted), "conv_id")
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return ordered.sortWithinPartitions("conv_id", "stretch").mapInArrow(_digests, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, now, done = None, None, []
    close = lambda: (conv, now[0], now[1].hexdigest(), now[2], now[3].hexdigest(), now[4])
    for batch in batches:
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != conv:
                if now:
                    done.append(close())
                conv, now = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(row["text"]):
                now[0] += 1
                now[1].update(f"{role}\n{text}\n".encode())
            for text in loss_texts(row["text"], np.array(row["ends"], np.int64), np.frombuffer(row["mask"], np.uint8).astype(np.int8)):
                now[2] += len(text)
                now[3].update(text.encode())
            now[4] += len(row["text"])
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done])
            done = []
    if now:
        yield pa.RecordBatch.from_pylist([dict(zip(names, close()))])
