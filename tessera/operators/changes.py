"""Change-stream normalisation: raw messages to classified, typed changes and rejects.

One job serves batch and streaming.  Each message is parsed once into a
``map<string,string>`` (nested objects stay JSON text), flattened from either the flat form
(row columns plus ``__op``, ``__source_ts_ms``, ``__source_lsn``) or the envelope form
(``op``, ``before``, ``after``, ``source``), then classified with column expressions only:
no per-row Python.  A message that cannot be used is not an error; it goes to the rejects
with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.decode import (
    BASE64, decode_value, instant_to_ntz, millis_to_ntz, pointed_numbers, value_sql,
)
from tessera.functions.keys import non_empty
from tessera.model import SOURCE_DB_TO_SYSTEM, TABLES, SourceTable

MESSAGE_KEY = ["topic", "partition", "offset"]
_MAP = "map<string,string>"

# Reasons a message is set aside, in the order they are tested.
TOMBSTONE = "tombstone"
BAD_JSON = "bad_json"
EMPTY_OBJECT = "empty_object"
UNKNOWN_TABLE = "unknown_table"
MISSING_KEY = "missing_key"

# Action taken for an operation: deletes change nothing, updates add a version, the rest
# (create, snapshot read, unknown codes) insert.
INSERT, VERSION, NONE = "insert", "version", "none"

# Columns whose quoted text may be base64 while bare numbers are plain.
ENCODED_DECIMALS = sorted({f.name for t in TABLES.values() if t.decimals == BASE64
                           for f in t.schema.fields if isinstance(f.dataType, T.DecimalType)})

CAPTURED_TOPICS = sorted(t.topic for t in TABLES.values())


def _literal_map(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(d.items()) for x in kv])


def _evaluated_once(c: Column) -> Column:
    """``c``, marked non-deterministic although its value never changes.

    Catalyst does not push a filter through a projection that holds a non-deterministic
    expression.  Every consumer filters on ``reason`` (and often ``table_name``); without
    this mark those filters are pushed below the classification and re-run each JSON
    parse they depend on inside the predicate, several times per message.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def captured(events: DataFrame) -> DataFrame:
    """Messages of the captured service tables only, each redelivery kept once.

    Topics are matched exactly against ``<prefix>.public.<table>`` of each connector's
    table list; tombstones and malformed values of those topics are kept.
    """
    return events.filter(F.col("topic").isin(CAPTURED_TOPICS)).dropDuplicates(MESSAGE_KEY)


def parse_changes(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Classify raw messages.

    Adds: ``body`` (the payload: the ``after`` object if that key exists, else the whole
    message), ``before``, ``table_name``, ``op``, ``action``, ``source_system_id``,
    ``business_key``, ``load_date``, ``source_lsn`` and ``reason`` (NULL when accepted).

    With ``dedupe`` each (topic, partition, offset) counts once.  Loaders whose
    aggregations are insensitive to exact copies pass ``dedupe=False`` and skip the shuffle.
    """
    if dedupe:
        events = events.dropDuplicates(MESSAGE_KEY)
    # The parser stops after the first object; as the only item of a list, an object with more
    # text behind it is an error.
    items = F.from_json(F.concat(F.lit("["), pointed_numbers(F.col("value"), ENCODED_DECIMALS), F.lit("]")), f"array<{_MAP}>",
                        {"allowSingleQuotes": "false"})
    # A column of its own, as a text is parsed again for each mention of the expression.
    df = events.withColumn("_items", items)
    df = df.withColumn("_m", F.when(F.size("_items") == 1, F.get("_items", F.lit(0)))).drop("_items")
    m = F.col("_m")
    env = F.map_contains_key(m, "after")
    df = df.select(
        "*",
        F.when(env, F.from_json(m["after"], _MAP)).otherwise(m).alias("body"),
        F.from_json(m["before"], _MAP).alias("before"),
        F.from_json(m["source"], _MAP).alias("_src"),
    )
    src = F.col("_src")
    table = F.coalesce(src["table"], F.try_element_at(F.split("topic", r"\."), F.lit(3)))
    has_before = F.coalesce(F.map_contains_key(m, "before"), F.lit(False))
    has_after = F.coalesce(env, F.lit(False))
    op = F.coalesce(
        m["__op"], m["op"],
        F.when(has_before & has_after, "u").when(has_before, "d").otherwise("c"),
    )
    owner = _literal_map({t.name: t.system for t in TABLES.values()})
    key_col = _literal_map({t.name: t.business_key for t in TABLES.values()})
    df = df.withColumn("table_name", table).withColumn("op", op)
    kc = F.element_at(key_col, F.col("table_name"))
    business_key = F.when(
        kc.isNotNull(),
        F.coalesce(non_empty(F.col("body")[kc]), non_empty(F.col("before")[kc])),
    )
    millis = F.coalesce(m["__source_ts_ms"].try_cast("long"), src["ts_ms"].try_cast("long"))
    df = df.select(
        "*",
        F.when(F.col("op") == "d", NONE).when(F.col("op") == "u", VERSION)
        .otherwise(INSERT).alias("action"),
        F.coalesce(F.element_at(_literal_map(SOURCE_DB_TO_SYSTEM), src["db"]),
                   F.element_at(owner, F.col("table_name"))).alias("source_system_id"),
        business_key.alias("business_key"),
        F.coalesce(millis_to_ntz(millis), instant_to_ntz(F.col("timestamp"))).alias("load_date"),
        F.coalesce(m["__source_lsn"].try_cast("long"),
                   src["lsn"].try_cast("long")).alias("source_lsn"),
    )
    reason = (
        F.when(F.col("value").isNull(), TOMBSTONE)
        .when(m.isNull(), BAD_JSON)
        .when(F.size(m) == 0, EMPTY_OBJECT)
        .when(F.col("table_name").isNull() | ~F.col("table_name").isin(list(TABLES)),
              UNKNOWN_TABLE)
        .when(F.col("business_key").isNull(), MISSING_KEY)
    )
    return df.select("*", _evaluated_once(reason).alias("reason")).drop("_m", "_src")


NORMALISED_COLUMNS = [
    "topic", "partition", "offset", "table_name", "op", "action", "source_system_id",
    "business_key", "load_date", "source_lsn",
]


def normalise(events: DataFrame) -> DataFrame:
    """One classified change per accepted message (see :func:`parse_changes`)."""
    return parse_changes(events).filter(F.col("reason").isNull()).select(NORMALISED_COLUMNS)


def rejects(events: DataFrame) -> DataFrame:
    """Every distinct message normalisation does not accept, with its reason and raw text."""
    return (parse_changes(events).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "value"))


# Fields of a message about the change itself; no table declares them.
ENVELOPE_FIELDS = ["op", "before", "after", "source", "ts_ms", "transaction"]


def unmodelled_fields(events: DataFrame) -> DataFrame:
    """Tables and payload fields of the change stream that the model does not declare.

    One row for each field, with the messages that carry it, those where it is not null, and when
    it was first and last seen.  Messages that loading rejects for an unknown table or a missing
    key count too; in an unknown table every field is listed.
    """
    declared = F.create_map(*[c for t in TABLES.values() for c in (F.lit(t.name), F.lit(t.columns))])
    known = F.coalesce(F.try_element_at(declared, F.col("table_name")), F.array().cast("array<string>"))
    fields = F.array_except(F.map_keys("body"), F.concat(known, F.lit(ENVELOPE_FIELDS)))
    return (parse_changes(events).filter("table_name IS NOT NULL")
            .select("table_name", "timestamp", "body", F.explode(fields).alias("field"))
            .filter(~F.startswith("field", F.lit("__")))
            .groupBy("table_name", "field")
            .agg(F.count("*").alias("messages"), F.count(F.try_element_at("body", F.col("field"))).alias("non_null"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def decoded_columns(table: SourceTable, columns: list[str] | None = None) -> list[Column]:
    """Typed columns of ``table`` decoded from the parsed payload ``body``.

    Fields are taken by name; absent fields are NULL; extra fields are ignored.  The
    table's business-key column carries the normalised business key, which falls back to
    the before image.
    """
    out = []
    for name in columns or table.columns:
        if name == table.business_key:
            out.append(F.col("business_key").alias(name))
        else:
            out.append(decode_value(f"body['{name}']", table.dtype(name), table.decimals).alias(name))
    return out


def bad_field_count(table: SourceTable) -> Column:
    """Fields present with a non-null value that decoded to NULL."""
    flags = [f"CASE WHEN body['{f.name}'] IS NOT NULL AND "
             f"({value_sql(f"body['{f.name}']", f.dataType, table.decimals)}) IS NULL THEN 1 ELSE 0 END"
             for f in table.schema.fields]
    return F.expr(f"CAST({' + '.join(flags)} AS INT)")


def order_changes_typed(events: DataFrame) -> DataFrame:
    """Accepted order changes (deletes included) decoded into typed order rows."""
    t = TABLES["orders"]
    cols = ["status", "order_date", "updated_at", "expected_delivery_date",
            "actual_delivery_date", "subtotal", "total_amount"]
    parsed = parse_changes(events).filter(F.col("reason").isNull()
                                          & (F.col("table_name") == t.name))
    return parsed.select(
        "topic", "partition", "offset",
        F.col("business_key").alias("order_external_id"), "op",
        *decoded_columns(t, cols),
        bad_field_count(t).alias("bad_fields"),
    )


def product_changes_with_defaults(events: DataFrame) -> DataFrame:
    """Accepted non-delete product changes, typed, with service defaults for absent keys.

    Defaults (currency USD, is_active and is_current true) apply only when the key is
    missing from the payload; a key sent as JSON null stays NULL.
    """
    t = TABLES["products"]
    parsed = parse_changes(events).filter(
        F.col("reason").isNull() & (F.col("table_name") == t.name) & (F.col("action") != NONE))
    body = F.col("body")

    def with_default(name: str, default) -> Column:
        value = decode_value(f"body['{name}']", t.dtype(name), t.decimals)
        return F.when(F.map_contains_key(body, name), value).otherwise(F.lit(default)).alias(name)

    return parsed.select(
        "topic", "partition", "offset",
        F.col("business_key").alias("product_sku"),
        *decoded_columns(t, ["price", "dimensions_length_cm"]),
        with_default("currency", "USD"),
        with_default("is_active", True),
        with_default("is_current", True),
        *decoded_columns(t, ["updated_at"]),
    )
