r"""Token ids of a corpus as flat binary files that training reads through a memory map.

A folder holds numbered parts.  ``tokens-N.bin`` has the ids of one part's documents back to
back, as unsigned 16-bit integers if the vocabulary fits, else 32-bit.  ``offsets-N.bin`` has
64-bit integers: for each document the number of ids before it in the whole corpus, then one
more for the end of the part.  ``documents-N.bin`` has the 64-bit document ids.  Parts follow
each other in order of document id, and so do the documents of a part.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import stored, text_of

#: Pieces of text whose ids a task remembers, per kind of piece.
REMEMBERED = 400_000
#: Bytes of text in a part, about, so that tasks and readers can hold its offsets and ids.
PART_BYTES = 256 << 20
#: Stands for a null document id in ``documents-N.bin``.
NO_ID = np.iinfo(np.int64).min

# The split pattern of a byte-level tokeniser parts letters from all else, and keeps one blank
# with what follows it.  So a text can be encoded in pieces: letters with the blank before
# them, the rest of a word, white space up to its last character, or that character.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_PIECES = re.compile(f" ?[{_LETTERS}]++(?=[\\0-@\\[-`{{-\x7f]|\\Z)| ?[^{_SPACE}]+"
                     f"|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]+")
_ONLY_LETTERS = re.compile(f" ?[{_LETTERS}]+")
_BLANK_RUN = re.compile(f" (?:[{_SPACE}]|\\Z)")

# Byte-level vocabularies write a byte as the character of its number where that is printable,
# and the others in order from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_AS_WRITTEN = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_BLANK = chr(_AS_WRITTEN[ord(" ")])
_MARKS = ".,;:!?"


class _Remembered(dict):
    """Values by key, found once; forgotten when there are too many."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.find(key)
        return value


class _Words(_Remembered):
    """Ids of words after a blank.  Of letters with a mark behind them only the letters are kept."""

    def __init__(self, find, marks):
        super().__init__(find)
        self.marks = marks

    def __missing__(self, key):
        if key[-1:] in _MARKS and key.isascii() and key[:-1].isalpha():
            return self[key[:-1]] + self.marks[key[-1]]
        return super().__missing__(key)


class Encoder:
    """Ids of whole texts by the file of a byte-level ``tokenizers`` tokeniser.

    Most words of a corpus repeat, so ids are remembered for pieces of text.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model = self.tokenizer.model  # fetched once: each mention of the attribute makes a new object
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        last = max(self.tokenizer.get_vocab().values(), default=-1)
        self.as_bytes = [i.to_bytes(self.kind.itemsize, "little") for i in range(last + 1)]
        self.pieces = _Remembered(self._piece)
        self.after_blank = _Words(self._after_blank, self.pieces)

    def _joined(self, ids: Iterable[int]) -> bytes:
        return b"".join([self.as_bytes[i] for i in ids])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _letters(self, written: str) -> bytes:
        """Ids of letters and the blank before them, which are one unit to the model."""
        as_bytes = self.as_bytes
        return b"".join([as_bytes[t.id] for t in self.model.tokenize(written)])

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha() and piece[0] == " ":
            return self.after_blank[piece[1:]]
        if _ONLY_LETTERS.fullmatch(piece):
            return self._letters(piece.encode().decode("latin-1").translate(_AS_WRITTEN))
        return self._joined(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _after_blank(self, words: str) -> bytes:
        if words.isascii() and words.isalpha():  # written as they are
            return self._letters(_BLANK + words)
        first, *rest = _PIECES.findall(" " + words)
        if not rest:
            return self._piece(first)
        # The word before a mark or line break is kept where the same word alone is.
        start = self.after_blank[first[1:]] if len(first) > 1 else self.pieces[first]
        return start + b"".join([self.pieces[piece] for piece in rest])

    def _in_pieces(self, text: str) -> bytes:
        return b"".join([self.pieces[piece] for piece in _PIECES.findall(text)])

    def encode(self, text: str) -> bytes:
        """The ids of the text as bytes of :attr:`kind`."""
        if self.added.search(text):  # these tokens may reach over pieces
            return self._whole(text)
        if _BLANK_RUN.search(text):
            return self._in_pieces(text)
        first, *rest = text.split(" ")
        return self._in_pieces(first) + b"".join(map(self.after_blank.__getitem__, rest))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if re.match(r"\w+:/", path) else f"file://{os.path.abspath(path)}")


def _write(path: str, name: str, blocks: Iterable[bytes]) -> None:
    """Write a file under a passing name first, so that a lost task leaves no half file."""
    store, folder = _open(path)
    passing = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(passing) as out:
        for block in blocks:
            out.write(block)
    store.move(passing, f"{folder}/{name}")


def _read(path: str, name: str, kind: str | np.dtype) -> np.ndarray:
    """A file as an array: mapped where the file system is mounted, else read."""
    store, folder = _open(path)
    if isinstance(store, fs.LocalFileSystem):
        file = f"{folder}/{name}"
        return np.memmap(file, kind, "r") if os.path.getsize(file) else np.zeros(0, kind)
    with store.open_input_stream(f"{folder}/{name}") as file:
        return np.frombuffer(file.read(), kind)


def _write_tokens(path: str, tokenizer_file: str, end_id: int, kept: Broadcast):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        if "encoder" not in kept.value:
            kept.value["encoder"] = Encoder(tokenizer_file)
        encoder, ids, ends = kept.value["encoder"], [], [0]
        end = np.array([end_id], encoder.kind).tobytes()

        def documents() -> Iterator[bytes]:
            for batch in chain([first], batches):
                for i, text in zip(batch["doc_id"], batch["text"], strict=True):
                    block = encoder.encode(text) + end
                    ids.append(NO_ID if pd.isna(i) else int(i))
                    ends.append(ends[-1] + len(block) // encoder.kind.itemsize)
                    yield block

        part = int(first["part"].iloc[0])
        _write(path, f"tokens-{part:06d}.bin", documents())
        _write(path, f"documents-{part:06d}.bin", [np.array(ids, "<i8").tobytes()])
        yield pd.DataFrame({"part": [part], "width": [encoder.kind.itemsize], "tokens": [ends[-1]],
                            "ends": [np.array(ends, "<i8").tobytes()]})
    return run


def _write_offsets(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, base, ends in zip(batch["part"], batch["base"], batch["ends"], strict=True):
                _write(path, f"offsets-{part:06d}.bin", [(np.frombuffer(ends, "<i8") + base).tobytes()])
            yield batch[["part", "width", "base", "tokens"]]
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      parts: int | None = None) -> DataFrame:
    """Encode every text and write the ids, each document closed by ``end_id``.

    Reads ``doc_id`` (an integer) and ``text``.  ``path`` is an existing or new folder that
    all executors share.  Returns one row per part: ``part``, ``width`` (bytes of an id),
    ``base`` (ids before the part) and ``tokens``.  Without ``parts`` there are as many as
    shuffle partitions, and more for a corpus of over ``PART_BYTES`` each.  Rows of one ``doc_id`` follow each other;
    null ids come first.
    """
    spark = docs.sparkSession
    if parts is None:
        size = docs.agg(F.sum(F.octet_length(text_of()))).first()[0] or 0
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    store, folder = _open(path)
    store.create_dir(folder)
    ordered = (docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))
    # A Python worker keeps its copy of a broadcast value, so its tasks share an encoder and the words it knows.
    kept = spark.sparkContext.broadcast({})
    written = stored(ordered.mapInPandas(_write_tokens(path, tokenizer_file, end_id, kept),
                                         "part int, width int, tokens long, ends binary"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return stored(written.join(bases, "part").mapInPandas(
        _write_offsets(path), "part int, width int, base long, tokens long"), "token-bases")


def _documents(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, width in zip(batch["part"], batch["width"], strict=True):
                tokens = _read(path, f"tokens-{part:06d}.bin", f"<u{width}")
                starts = _read(path, f"offsets-{part:06d}.bin", "<i8")
                ids = _read(path, f"documents-{part:06d}.bin", "<i8")
                for a in range(0, len(ids), 500):
                    own = range(a, min(a + 500, len(ids)))
                    yield pd.DataFrame({
                        "doc_id": pd.array([None if ids[i] == NO_ID else ids[i] for i in own], "Int64"),
                        "start": starts[a:own.stop], "n_tokens": np.diff(starts[a:own.stop + 1]),
                        "ids": [tokens[starts[i] - starts[0]:starts[i + 1] - starts[0]].astype("<u4").tobytes()
                                for i in own]})
    return run


def read_token_files(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``parts`` is what :func:`write_token_files` returned, ``ids`` the document's ids as
    little-endian unsigned 32-bit integers.
    """
    dealt = parts.select("part", "width").repartition(max(1, parts.count()), "part")
    return dealt.mapInPandas(_documents(path), "doc_id long, start long, n_tokens long, ids binary")
