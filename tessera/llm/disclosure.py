"""Personal data in texts, and the terms around it that give it away.

Addresses, numbers and the like are found by their form.  Taking them out is not enough if
the words beside them point to the same person.  How much a term reveals of an entity is
measured over the whole corpus: their pointwise mutual information, as a share of the
entity's own information content.  A term that occurs nowhere but beside the entity reveals
all of it (1), one that is as common elsewhere reveals nothing (0).  This holds for entities of
a single document too: a term found in few others leads to it, even if they met by chance.
Terms above one threshold are generalised wherever they occur.  Above a higher one they are
removed, but only if they met the entity in several documents: one meeting proves no tie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import has_bit, key_bitmap, stored, text_of
from tessera.llm.word_hashes import Words, chunks

#: Terms on each side of an entity that are taken to speak of it.
BESIDE = 8
#: Share of an entity's information from which a term is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Bits of the bitmaps that pick the terms to look at (2 MB each).
TERM_BITS = 24

KINDS = ("email", "ip", "card", "phone", "general", "remove")
#: What each kind is replaced with; general terms become the bare fact that a term stood there.
REPLACEMENTS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[TERM]",
                "remove": ""}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits without the rest of an address are passed over in one step.
_IP = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain; found from the @, so in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of personal data known by its form.

    Matches of each kind are leftmost and do not overlap; those whose numbers are out of
    range or fail their check digit are dropped.
    """
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if len(parts) > 1 and all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _NO_DIGIT.sub("", m[0])) <= 19 and _passes_luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


_SPANS = "array<struct<kind:string,start:int,stop:int>>"


def _entities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Base spans of each document, its entities, and pairs of entity and term beside it."""
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            spans, near = base_spans(text), set()
            if spans:
                data = text.encode()
                words = Words([data], lower=True, signs=True)
                chars = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80) - 1
                begin, end = chars[words.begin], chars[words.end - 1] + 1
                values = Words([text[a:b].translate(_JOINED).encode() for _, a, b in spans], lower=True)
                own = np.zeros(len(begin), bool)
                for _, a, b in spans:
                    own[np.searchsorted(end, a, "right"):np.searchsorted(begin, b)] = True
                terms, place = words.hashes[~own].view(np.int64), begin[~own]
                for (_, a, _), entity in zip(spans, values.hashes.view(np.int64).tolist(), strict=True):
                    at = np.searchsorted(place, a)
                    near |= {(entity, t) for t in terms[max(0, at - BESIDE):at + BESIDE].tolist()}
            rows.append((doc, [dict(zip(("kind", "start", "stop"), s, strict=True)) for s in spans],
                         [{"entity": e, "term": t} for e, t in near]))
        yield pd.DataFrame(rows, columns=["doc_id", "spans", "near"])


_JOINED = str.maketrans("", "", " ")


def _term_counts(bitmap):
    """In how many documents of a task's batch each term of the bitmap occurs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, found = [t.encode() for t in batch["text"]], []
            for a, b in chunks(texts):
                words = Words(texts[a:b], lower=True, signs=True)
                terms = words.hashes.view(np.int64)
                at = np.flatnonzero(has_bit(bitmap.value, terms))
                doc = np.searchsorted(words.first, at, "right")
                order = np.lexsort((terms[at], doc))
                doc, terms = doc[order], terms[at][order]
                new = np.ones(len(doc), bool)
                new[1:] = (np.diff(doc) != 0) | (np.diff(terms) != 0)
                found.append(terms[new])
            terms, docs = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
            yield pd.DataFrame({"term": terms, "docs": docs})
    return run


def _term_places(bitmap):
    """Where terms of the bitmap stand, in code points."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, found = batch["doc_id"].to_numpy(), [t.encode() for t in batch["text"]], []
            for a, b in chunks(texts):
                words = Words(texts[a:b], lower=True, signs=True)
                terms = words.hashes.view(np.int64)
                at = np.flatnonzero(has_bit(bitmap.value, terms))
                chars = np.cumsum(np.frombuffer(words.data, np.uint8) & 0xC0 != 0x80)
                doc = np.searchsorted(words.first, at, "right") - 1
                first_byte = np.cumsum([0] + [len(t) + 1 for t in texts[a:b]])[doc]
                before = np.where(first_byte > 0, chars[first_byte - 1], 0)
                found.append(pd.DataFrame({"doc_id": ids[a + doc], "term": terms[at],
                                           "start": chars[words.begin[at]] - 1 - before,
                                           "stop": chars[words.end[at] - 1] - before}))
            yield pd.concat(found) if found else pd.DataFrame(columns=["doc_id", "term", "start", "stop"])
    return run


def revealing_terms(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``term`` (a hash), the ``disclosure`` of the entity it reveals most, and its ``kind``.

    ``near`` has one row per document, ``entity`` and ``term`` beside it.
    """
    spark = docs.sparkSession
    entities = near.select("doc_id", "entity").distinct().groupBy("entity").agg(F.count("*").alias("entity_docs"))
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("both"))
    # Only counts matter from here on, so a common term has few rows however many entities it meets.
    links = stored(pairs.join(entities, "entity").select("term", "both", "entity_docs").distinct(), "entity-terms")
    bitmap = spark.sparkContext.broadcast(key_bitmap(links.select("term"), TERM_BITS))
    counts = (docs.select(text_of().alias("text")).mapInPandas(_term_counts(bitmap), "term long, docs long")
              .groupBy("term").agg(F.sum("docs").alias("term_docs")))
    content = F.log(F.lit(float(docs.count())) / F.col("entity_docs"))
    told = (links.join(counts, "term").filter(content > 0)
            .withColumn("told", 1 + F.log(F.col("both") / F.col("term_docs")) / content))
    return (told.groupBy("term").agg(F.max("told").alias("disclosure"),
                                     F.bool_or((F.col("told") >= REMOVE) & (F.col("both") > 1)).alias("tied"))
            .filter(F.col("disclosure") >= GENERALISE)
            .select("term", "disclosure", F.when(F.col("tied"), "remove").otherwise("general").alias("kind")))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``stop`` in code points) of every row.

    Reads ``doc_id`` and ``text``.  Spans come in the order of :data:`KINDS`, then of their
    start.  Those of terms may lie inside others.  Rows without an id have only base spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_of().alias("text"))
    found = stored(texts.mapInPandas(
        _entities, f"doc_id {kind}, spans {_SPANS}, near array<struct<entity:long,term:long>>"), "personal-data")
    near = found.filter("doc_id IS NOT NULL").select("doc_id", F.inline("near")).distinct()
    terms = stored(revealing_terms(docs, near), "revealing-terms")
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(terms.select("term"), TERM_BITS))
    places = (texts.mapInPandas(_term_places(bitmap), f"doc_id {kind}, term long, start int, stop int")
              .join(terms, "term").groupBy("doc_id")
              .agg(F.sort_array(F.collect_set(F.struct("kind", "start", "stop"))).alias("terms")))
    return found.select("doc_id", "spans").join(places, "doc_id", "left").select(
        "doc_id", F.concat("spans", F.coalesce("terms", F.array().cast(_SPANS))).alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every span replaced as :data:`REPLACEMENTS` says.

    Of overlapping spans the one that starts first counts, then the longest.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                parts, done = [], 0
                for s in sorted(spans if spans is not None else [], key=lambda s: (s["start"], -s["stop"])):
                    if s["start"] >= done:
                        parts += [text[done:s["start"]], REPLACEMENTS[s["kind"]]]
                        done = s["stop"]
                out.append("".join([*parts, text[done:]]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": out})

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = personal_data(docs).filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return (docs.select("doc_id", text_of().alias("text")).join(spans, "doc_id", "left")
            .mapInPandas(run, f"doc_id {kind}, text string"))
