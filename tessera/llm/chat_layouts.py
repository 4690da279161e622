"""Chat records of any known layout as canonical turns, and turns as training text.

Chat data comes as message lists, prompt and response pairs, instructions with an optional
input, and more.  Declarative mappings say where the turns are.  Which of the paths that any
mapping reads a record has are hashed, and the hash is looked up in one map of all mappings, so
one pass converts a table in which every record may have another layout.  Other fields, such as
ids, do not matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ------------------------------------------------------------------------------- layouts


@dataclass(frozen=True)
class MessageList:
    """Turns in a list at ``path``; each has a role field and a text field.

    ``roles`` gives the canonical names of roles that the layout calls otherwise.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [self.path]

    def fits(self, record: Column) -> Column:
        """Whether the list is empty, or of objects that have roles and texts."""
        kind = F.schema_of_variant(_at(record, self.path))
        items = F.try_variant_get(record, f"$.{self.path}", "array<variant>")

        def plain(name: str) -> Column:
            return (F.exists(items, lambda m: _at(m, name).isNotNull())
                    & F.forall(items, lambda m: F.coalesce(_is_plain(_at(m, name)), F.lit(True))))
        return (kind == "ARRAY<VOID>") | kind.startswith("ARRAY<OBJECT<") & plain(self.role) & plain(self.text)

    def turns(self, record: Column) -> Column:
        items = F.variant_get(record, f"$.{self.path}",
                              f"array<struct<`{self.role}`:string,`{self.text}`:string>>")
        return F.transform(items, lambda m: _turn(
            reduce(lambda known, r: F.when(m[self.role] == r[0], r[1]).otherwise(known),
                   self.roles.items(), m[self.role]), m[self.text]))


@dataclass(frozen=True)
class Fields:
    """One turn per pair of role and paths; texts at several paths are joined by a blank line."""

    parts: Sequence[tuple[str, Sequence[str]]]

    def paths(self) -> list[str]:
        return [path for _, paths in self.parts for path in paths]

    def fits(self, record: Column) -> Column:
        """Whether there is a plain value at every path."""
        return reduce(Column.__and__, [_is_plain(_at(record, p)) for p in self.paths()])

    def turns(self, record: Column) -> Column:
        def text(paths: Sequence[str]) -> Column:
            texts = [F.variant_get(record, f"$.{p}", "string") for p in paths]
            return F.concat_ws("\n\n", *[F.when(t != "", t) for t in texts])
        return F.array(*[_turn(F.lit(role), text(paths)) for role, paths in self.parts])


LAYOUTS: dict[str, MessageList | Fields] = {
    "messages": MessageList("messages", "role", "content"),
    "conversations": MessageList("conversations", "from", "value",
                                 {"human": "user", "gpt": "assistant"}),
    "nested_messages": MessageList("data.messages", "role", "content"),
    "instruction": Fields([("user", ["instruction"]), ("assistant", ["output"])]),
    "instruction_input": Fields([("user", ["instruction", "input"]), ("assistant", ["output"])]),
    "system_instruction": Fields([("system", ["system"]), ("user", ["instruction", "input"]),
                                  ("assistant", ["output"])]),
    "prompt_completion": Fields([("user", ["prompt"]), ("assistant", ["completion"])]),
    "prompt_response": Fields([("user", ["prompt"]), ("assistant", ["response"])]),
    "question_answer": Fields([("user", ["question"]), ("assistant", ["answer"])]),
}


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _at(record: Column, path: str) -> Column:
    """The variant at a path: null if there is none, but not if its value is a JSON null."""
    return F.try_variant_get(record, f"$.{path}", "variant")


def _is_plain(value: Column) -> Column:
    return ~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)<")


def field_paths(record: Column) -> Column:
    """The nested field paths of a variant, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record),
                            r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9, ]+\))?(?=[,>])", "")


def canonical_turns(records: DataFrame, record: str = "record",
                    layouts: Mapping[str, MessageList | Fields] | None = None) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role and text, in order) to each record.

    ``record`` names a variant column, or a string column of JSON.  Records that are null, no
    JSON, or of a layout without a mapping keep their row with null ``layout`` and ``turns``;
    count them by ``fingerprint``, the hash of their nested field paths, to see which mapping is
    missing.  So do records with a path that only other mappings read, as their own would leave
    out a part of the conversation.  Missing roles and texts are empty.
    """
    layouts = LAYOUTS if layouts is None else layouts
    value = F.col(record)
    if dict(records.dtypes)[record] == "string":
        value = F.try_parse_json(value)
    read = records.withColumn("_record", value) \
        .withColumn("fingerprint", F.xxhash64(field_paths(F.col("_record"))))
    known = sorted({path for mapping in layouts.values() for path in mapping.paths()})
    read = read.withColumn("_paths", F.array_compact(F.array(
        *[F.when(_at(F.col("_record"), p).isNotNull(), p) for p in known])))
    # Mappings of the same paths, such as lists with other field names, share an entry.
    shapes: dict[tuple[str, ...], list[str]] = {}
    for name, mapping in layouts.items():
        shapes.setdefault(tuple(sorted(set(mapping.paths()))), []).append(name)
    by_hash = F.create_map(*[c for paths, names in shapes.items() for c in (
        F.xxhash64(F.array(*map(F.lit, paths))), F.array(*map(F.lit, names)))])
    read = read.withColumn("_mappings", F.try_element_at(by_hash, F.xxhash64("_paths")))
    layout = turns = F.lit(None)
    for name, mapping in layouts.items():
        fits = F.array_contains("_mappings", name) & mapping.fits(F.col("_record"))
        layout = F.when(fits, F.lit(name)).otherwise(layout)
        turns = F.when(F.col("layout") == name, mapping.turns(F.col("_record"))).otherwise(turns)
    return read.withColumn("layout", layout).withColumn("turns", turns).drop("_record", "_paths", "_mappings")


# ------------------------------------------------------------------------------ template

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Starts of the control strings of common chat templates, this one's included.  In texts a
#: backslash after their first character keeps a tokeniser from reading them as control tokens.
CONTROL = r"([<\[])(?=\||/?INST\]|/?s>|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chat(records: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Add the training text of ``turns`` and its loss mask.

    ``formatted`` is, for each turn, a start mark, the role, a separator, the text and an end
    mark, with control strings inside roles and texts escaped.  ``loss_mask`` has for each
    turn how many characters to ``skip`` from its start and how many to ``learn`` after them:
    the texts of ``learned_role``, and nothing of other turns.  Null turns give null, an
    empty list an empty text.
    """
    def head(t: Column) -> Column:
        return F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT))

    return records.withColumns({
        "formatted": F.array_join(F.transform("turns", lambda t: F.concat(
            head(t), escaped(t["text"]), F.lit(END))), ""),
        "loss_mask": F.transform("turns", lambda t: F.struct(
            F.char_length(head(t)).alias("skip"),
            F.when(t["role"] == learned_role, F.char_length(escaped(t["text"]))).otherwise(0)
            .alias("learn"))),
    })


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Add what the training text holds: ``read_turns`` and, in order, the ``learned`` texts."""
    # Escaped texts hold no mark, so every mark found is the template's own.
    turns = F.slice(F.split("formatted", r"<\|im_end\|>", -1), 1, F.size("loss_mask"))

    def role_and_text(t: Column) -> Column:
        return F.split(F.substring(t, F.lit(len(TURN) + 1), F.length(t)), r"<\|im_sep\|>", 2)

    return formatted.withColumns({
        "read_turns": F.transform(turns, lambda t: F.struct(
            unescaped(role_and_text(t)[0]).alias("role"), unescaped(role_and_text(t)[1]).alias("text"))),
        "learned": F.filter(
            F.zip_with(turns, "loss_mask", lambda t, m: F.when(m["learn"] > 0, unescaped(
                F.substring(t, m["skip"] + 1, m["learn"])))), lambda t: t.isNotNull()),
    })


def conversation_records(messages: DataFrame) -> DataFrame:
    """Rows of single messages (``conv_id``, ``turn``, ``role``, ``text``) as one record each.

    Messages follow their ``turn``, those of one turn their role and text.  A conversation is
    one training text, so its messages meet in one task.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return messages.groupBy("conv_id").agg(ordered.alias("m")).select(
        "conv_id", F.to_variant_object(F.struct(F.transform("m", lambda m: F.struct(
            m["role"].alias("role"), m["text"].alias("content"))).alias("messages"))).alias("record"))
