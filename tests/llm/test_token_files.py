import os
import random

import numpy as np
import pytest

from tessera.llm.queries import END_ID, tokenizer_file
from tessera.llm.token_files import Encoder, read_token_files, write_token_files


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file())


def test_pieces_give_the_ids_of_whole_texts(encoder):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "​", "a", "Word", "'s", "'", "1",
             "\xe9", "́", "!", "?.", "漢", "<|endoftext|>", "\x00", "﻿", "\U0001f600", "\xaa", "ǅ"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        ids = np.frombuffer(encoder.encode(text), encoder.kind).tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_known_word_is_not_encoded_again_before_a_mark():
    encoder = Encoder(tokenizer_file())
    asked, letters = [], encoder._letters
    encoder._letters = lambda written: asked.append(written) or letters(written)
    text = "so words, words. words! words\nand words"
    ids = np.frombuffer(encoder.encode(text), encoder.kind).tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum("words" in a for a in asked) == 1


def test_a_word_before_a_line_break_is_kept_once():
    encoder = Encoder(tokenizer_file())
    text = "some words.\nAnd more"
    ids = np.frombuffer(encoder.encode(text), encoder.kind).tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert "words" in encoder.after_blank and " words" not in encoder.pieces


def test_files_hold_the_ids_in_order(spark, documents, odd_texts, encoder, tmp_path):
    folder = str(tmp_path / "tokens")
    parts = write_token_files(documents(odd_texts + [(None, "no id")]), folder, tokenizer_file(), END_ID, 4)
    got = sorted(read_token_files(spark, folder, parts).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None] + [i for i, _ in odd_texts]
    start = 0
    for r, text in zip(got, ["no id"] + [t for _, t in odd_texts], strict=True):
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    flat = np.concatenate([np.memmap(os.path.join(folder, n), "<u2") for n in sorted(os.listdir(folder))
                           if n.startswith("tokens-")])
    assert len(flat) == start and not any(n.startswith("_") for n in os.listdir(folder))


def test_an_empty_table_has_no_files(spark, documents, tmp_path):
    parts = write_token_files(documents([]), str(tmp_path / "none"), tokenizer_file(), END_ID)
    assert read_token_files(spark, str(tmp_path / "none"), parts).collect() == []
