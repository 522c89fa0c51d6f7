"""Token ids, token files and chat formatting, against the tokenizers library
and exact round trips. Texts and turns are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventlens.llm import bpe, chat, jobs, token_files
from eventlens.llm.words import text_slices

ODD = [None, "", " \n", "don't STOP !'s", "<|endoftext|>x<|startoftext|>", "É é\xa0x ﬁ ß İ", "a\x1cb \x85c \x00", "中文字 123 😀😀", "́ x", "ΑΣ", "hello" * 3000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choices("aabbeehinrstt's .,!É1\n", k=rng.randint(1, 60))) for _ in range(500)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY))


def test_ids_and_decoded_text_equal_the_library(spark, texts, library):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = bpe.encode_decode(docs, jobs.read_tokenizer(jobs.WORD_VOCABULARY)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_hold_all_ids_in_order(spark, texts, library, scratch_dir):
    docs = spark.createDataFrame([(-3 * i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(docs, jobs.read_tokenizer(jobs.WORD_VOCABULARY), 2, path)
    rows = token_files.with_starts(token_files.read_token_files(spark, path), path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, reversed(texts), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_words_that_occur_once_are_not_remembered(library):
    encoder = token_files._Encoder(jobs.read_tokenizer(jobs.WORD_VOCABULARY))
    words = ["onerous", "the", "<|endoftext|>x", "\xa0"]
    found = encoder.ids(words, np.array([1, 2, 1, 3]))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [library.encode(w, add_special_tokens=False).ids for w in words]
    assert set(encoder.known) == {"the", "\xa0"} and encoder.ids(words, np.ones(4)) == found


def test_slices_of_text_stay_small():
    texts = pa.record_batch([pa.array(["x" * (1 << 20)] * 9 + [None, "y" * (5 << 20)])], ["text"])
    assert [part.num_rows for part in text_slices(texts)] == [4, 4, 2, 1]


@pytest.mark.parametrize("high", [1, 2, 300, 2**32])
@pytest.mark.parametrize("size", [0, 1, 8192, 20_001])
def test_packed_blocks_unpack(high, size):
    ids = np.random.default_rng(0).integers(0, high, size, dtype=np.uint32)
    ids[::97] = high - 1
    blocks, starts = token_files.pack(ids)
    assert (token_files.unpack(blocks, starts) == ids).all()
    assert (token_files.unpack(blocks, starts, 1, 2) == ids[8192:16384]).all()


def test_loss_mask_covers_the_assistant_alone():
    tokenizer = Tokenizer.from_str(jobs.read_tokenizer(jobs.BYTE_VOCABULARY))
    rng = random.Random(3)
    for _ in range(1000):
        text = lambda: "".join(rng.choices([" ", "\n", "a", "é", "😀", chat.MARK, "\\", "<|", "|>", "中"], k=rng.randint(0, 8)))
        turns = [(rng.choice(["user", "assistant", ""]), text()) for _ in range(4)]
        made, _, ends, mask = chat._formatted(turns, tokenizer)
        assert chat.read_turns(made) == turns
        assert chat.loss_texts(made, ends.astype(int), mask.astype("i1")) == [t for r, t in turns if r == "assistant" and t]


def test_long_conversations_are_formatted_in_stretches(spark, monkeypatch):
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i} " * 40_000) for i in range(8)] + [(2, 0, None, None)]
    found = {r.conv_id: r for r in jobs.chat_digests(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (8, sum(len(r[3]) for r in rows[1:8:2]))
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)


def test_rows_without_id_are_left_out_of_token_files(spark, scratch_dir):
    docs = spark.createDataFrame([(3, "one"), (None, "two"), (1, None)], "doc_id bigint, text string")
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(docs, jobs.read_tokenizer(jobs.WORD_VOCABULARY), 2, path)
    assert sorted((r.doc_id, r.n_tokens) for r in token_files.read_token_files(spark, path).collect()) == [(1, 1), (3, 2)]
