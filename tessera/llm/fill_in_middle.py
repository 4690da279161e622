"""Fill-in-the-middle training texts: cut a text at two line ends and move its middle to the end.

The cuts are found without splitting the text.  Its UTF-8 bytes are read as unsigned 64-bit
words; arithmetic on whole words marks the bytes that end a line, and a bit count of each word
tells how many it has.  The k-th line end is then in the first word where the running sum
reaches k, and is found inside that word by clearing its lower marks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import text_of

#: Marks before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
_TOP_BITS = np.uint64(0x8080808080808080)
_LINE_FEEDS = np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE = np.uint64(1)


class Lines:
    """The lines of a text: each ends with a line feed, but for a last one that may lack it."""

    def __init__(self, text: bytes):
        self.size = len(text)
        self.words = np.frombuffer(text + bytes(-len(text) % 8), "<u8")
        other = self.words ^ _LINE_FEEDS
        #: The top bit of every byte that is a line feed: no carry leaves a byte.
        self.ends = ~(((other & _LOW_BITS) + _LOW_BITS) | other) & _TOP_BITS
        self.before = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)
        feeds = int(self.before[-1]) if len(self.before) else 0
        self.feeds, self.count = feeds, feeds + (self.size > 0 and text[-1] != 10)

    def end(self, lines: int) -> int:
        """The byte after the first ``lines`` lines."""
        if lines == 0:
            return 0
        if lines > self.feeds:
            return self.size
        at = int(np.searchsorted(self.before, lines))
        word = int(self.ends[at])
        for _ in range(lines - 1 - (int(self.before[at - 1]) if at else 0)):
            word &= word - 1
        return 8 * at + (word & -word).bit_length() // 8

    def characters(self, stop: int) -> int:
        """Code points in the first ``stop`` bytes: all bytes but those that continue one."""
        words = self.words[:(stop + 7) // 8]
        continued = words & ~(words << _ONE) & _TOP_BITS
        if stop % 8:
            continued[-1] &= (_ONE << np.uint64(8 * (stop % 8))) - _ONE
        return stop - int(np.bitwise_count(continued).sum())


def _cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Lines of each text, and how many characters lie before its two cuts."""
    def found() -> Iterator[tuple[int, int, int]]:
        for t, a, b in zip(text, one, other, strict=True):
            lines = Lines(t.encode())
            places = sorted((a % (lines.count + 1), b % (lines.count + 1)))
            yield lines.count, *(lines.characters(lines.end(p)) for p in places)
    return pd.DataFrame(found(), columns=["lines", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, percent_spm: int = 50) -> DataFrame:
    """Each text with its middle moved to the end, for models that learn to fill gaps.

    Reads ``doc_id`` and ``text``; every row gives one row.  Prefix, middle and suffix are whole
    lines, cut at two places drawn by a hash of ``seed`` and ``doc_id``, so reruns agree and
    repeated ids are cut at the same draws.  ``percent`` % of the texts are changed, and of these
    ``percent_spm`` % have the suffix first.  Null texts count as empty.  Empty texts and those
    that hold one of the marks stay as they are.

    Returns ``doc_id``, ``lines``, ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    cuts = F.pandas_udf(_cuts, "lines long, first long, second long")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    cut = docs.select("doc_id", text_of().alias("text")).select(
        "doc_id", "text", cuts("text", draw(0), draw(1)).alias("cut"),
        F.when((F.col("text") == "") | marked | (draw(2) % 100 >= percent), "plain")
        .when(draw(3) % 100 < percent_spm, "spm").otherwise("psm").alias("form"))

    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.char_length("text"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    changed = F.col("form") != "plain"
    return cut.select("doc_id", F.col("cut.lines").alias("lines"), "form",
                      F.when(changed, F.col("cut.first")).alias("prefix_chars"),
                      F.when(changed, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
                      output.alias("output"))


def restored(form: Column, output: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(output))
