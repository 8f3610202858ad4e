"""Ragged profile records: JSON payloads whose keys come and go.

A payload is kept as a ``map<string,string>`` from top-level key to value:
strings as their text, other values as compact JSON, JSON null as NULL.
The map keeps every key, so the schema of a wide table can be discovered
with one distributed aggregation before it is fixed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.functions.text import WHITESPACE, strip_ws
from layerkit.functions.values import INFINITY_SPELLINGS, is_numeric_text, scrub_infinity_text

RECORD_TYPE = "map<string,string>"

# Spark's JSON reader rewrites numbers (0.0004 becomes 4.0E-4). Numbers are
# therefore turned into strings that start with this mark before parsing, and
# the mark is removed afterwards.
NUMBER_MARK = "\x01n:"
_ESCAPED_MARK = r"\\u0001n:"
# The text before the next number, with every string as a whole; then the number.
_NEXT_NUMBER = r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
# A payload that holds nothing: JSON null, false, zero, or an empty string, list or object.
_NOTHING = r'^\s*(null|false|""|\[\s*\]|\{\s*\}|-?0+(\.0+)?([eE][+-]?[0-9]+)?)?\s*$'


def _marked_record(payload: Column) -> Column:
    """The payload as a map whose numbers carry the mark; NULL when it is not a JSON object."""
    marked = F.regexp_replace(payload, F.lit(_NEXT_NUMBER), F.lit('$1"' + _ESCAPED_MARK + '$2"'))
    return F.when(F.btrim(payload, F.lit(WHITESPACE)).endswith("}"), F.from_json(marked, RECORD_TYPE))


def _last_of_each_key(record: Column) -> Column:
    """Where a key is repeated, its last value counts."""
    keys = F.array_distinct(F.map_keys(record))
    entries = F.reverse(F.map_entries(record))
    last = F.map_from_arrays(keys, F.transform(keys, lambda k: F.filter(entries, lambda e: e["key"] == k)[0]["value"]))
    return F.when(F.size(keys) < F.size(record), last).otherwise(record)


def payload_record(payload: Column | str, scrub: bool = False) -> Column:
    """The payload as a key -> text map; NULL when it is not a JSON object.

    Numbers stay exactly as written, also inside lists and objects. With
    ``scrub``, infinity spellings and numbers too large for a double become
    NULL; their keys are kept.
    """
    c = F.col(payload) if isinstance(payload, str) else payload

    def plain(v: Column) -> Column:
        number = F.substring(v, len(NUMBER_MARK) + 1, 1 << 30)
        nested = F.regexp_replace(v, f'"{re.escape(_ESCAPED_MARK[1:])}([^"]*)"', "$1")
        if scrub:
            number = F.when(F.abs(number.try_cast("double")) != float("inf"), number)
            nested = F.when(~v.isin(INFINITY_SPELLINGS), nested)
        return F.when(v.startswith(NUMBER_MARK), number).otherwise(nested)

    # The array binds the parsed map to a name, so it is parsed once.
    return F.transform(F.array(_marked_record(c)),
                       lambda r: F.transform_values(_last_of_each_key(r), lambda k, v: plain(v)))[0]


def text_fields(payload: str, fields: Iterable[str]) -> list[Column]:
    """The given top-level fields of a JSON object where they are strings, exactly as stored; else NULL."""
    parsed = F.from_json(payload, ", ".join(f"`{f}` variant" for f in fields))
    return [F.when(F.schema_of_variant(parsed[f]) == "STRING", F.variant_get(parsed[f], "$", "string")) for f in fields]


def with_symbol(record: Column, symbol: Column) -> Column:
    """Set key ``symbol`` of a record (added when absent)."""
    return F.map_concat(F.map_filter(record, lambda k, v: k != "symbol"),
                        F.create_map(F.lit("symbol"), symbol))


def unique_fetches(fetches: DataFrame) -> DataFrame:
    """Drop rows that landed twice (rows equal in ``fetch_id`` are copies)."""
    return fetches.dropDuplicates(["fetch_id"])


def with_attempt_status(fetches: DataFrame) -> DataFrame:
    """Add ``status``: what each single lookup attempt came to.

    ERROR when it has an error or a payload that is no JSON object; NO_DATA
    when the payload is missing or holds nothing (null, false, 0, or an empty
    string, list or object); FILTERED when ``marketCap`` is missing, null or
    the number zero; else OK. Only ``marketCap`` is taken out of the payload,
    as the text column ``market_cap``.
    """
    text = F.btrim("payload", F.lit(WHITESPACE))
    parsed = F.from_json("payload", "marketCap string, _broken string", {"columnNameOfCorruptRecord": "_broken"})
    cap = F.col("_parsed.marketCap")
    zero = is_numeric_text(cap) & (cap.try_cast("double") == 0)
    is_number = _marked_record(F.col("payload"))["marketCap"].startswith(NUMBER_MARK)
    return fetches.withColumn("_parsed", parsed).withColumn("status", (
        F.when(F.col("error").isNotNull(), "ERROR")
        .when(F.col("payload").isNull() | F.col("payload").rlike(_NOTHING), "NO_DATA")
        .when(~text.startswith("{") | ~text.endswith("}") | F.col("_parsed._broken").isNotNull(), "ERROR")
        .when(cap.isNull(), "FILTERED")
        .when(zero, F.when(is_number, "FILTERED").otherwise("OK"))
        .otherwise("OK"))).withColumn("market_cap", cap).drop("_parsed")


def lookup_outcomes(fetches: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Resolve each lookup's attempts into one outcome row per ``lookup_id``.

    ``status`` is that of the highest attempt (:func:`with_attempt_status`);
    ``keep`` names further columns to take from it, such as ``payload``.
    All aggregates ignore repeated copies of a fetch, so no separate
    de-duplication shuffle is needed, and all of them merge map-side (the
    attempt set of a lookup holds its few distinct attempt numbers), so the
    whole outcome costs one shuffle on the fine-grained ``lookup_id``: a ticker
    with many lookups does not concentrate in one task. Payloads take part in
    it only when they are kept.
    """
    last = F.max_by(F.struct("status", "symbol", *keep), "attempt")
    grouped = with_attempt_status(fetches).groupBy("lookup_id").agg(
        last.alias("_last"),
        F.size(F.collect_set("attempt")).cast("int").alias("attempts"),
        F.min_by("requested_at", "attempt").alias("first_requested_at"),
    )
    return grouped.select("lookup_id", strip_ws(F.col("_last.symbol")).alias("symbol"), "attempts",
                          "first_requested_at", "_last.status", *[f"_last.{c}" for c in keep])


def field_statistics(fetches: DataFrame) -> DataFrame:
    """Per top-level payload key: how often it is present, non-null, numeric.

    Records are the distinct fetches with a payload. ``all_numeric`` marks
    fields that a wide table types as numbers. The aggregation is partial
    (map-side) per key, so its shuffle carries one row per key and task.
    """
    records = unique_fetches(fetches.filter(F.col("payload").isNotNull()).select("fetch_id", "payload"))
    return record_field_statistics(records.select(payload_record("payload").alias("record")), "record")


def record_field_statistics(df: DataFrame, record: str) -> DataFrame:
    """:func:`field_statistics` over a column of record maps."""
    kv = df.select(F.explode(F.col(record)).alias("field", "value"))
    non_null = F.col("value").isNotNull() & ~F.col("value").isin(INFINITY_SPELLINGS)
    numeric = non_null & is_numeric_text(F.col("value"))
    stats = kv.groupBy("field").agg(
        F.count("*").alias("present"),
        F.count(F.when(non_null, 1)).alias("non_null"),
        F.count(F.when(numeric, 1)).alias("numeric"),
    )
    return stats.withColumn("all_numeric", (F.col("non_null") > 0) & (F.col("numeric") == F.col("non_null")))


def typed_fields(df: DataFrame, record: str) -> list[tuple[str, bool]]:
    """Sorted (field, all_numeric) pairs of a record column; only names reach the driver."""
    rows = record_field_statistics(df, record).select("field", "all_numeric").collect()
    return sorted(((r.field, bool(r.all_numeric)) for r in rows), key=lambda t: t[0])


def field_columns(fields: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """A column name for every field that no other column has, whatever the letter case.

    A field keeps its name if it can: characters other than letters, digits and
    underscores become underscores, and a name that is taken gets a number.
    """
    used, names = {t.lower() for t in taken}, {}
    for field in fields:
        base = re.sub(r"\W", "_", field, flags=re.ASCII) or "_"
        name, n = base, 1
        while name.lower() in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name.lower())
        names[field] = name
    return names


def wide_table(records: DataFrame, record: str, fields: list[tuple[str, bool]], keep=(),
               as_text: Iterable[str] = ()) -> DataFrame:
    """One column per discovered field, infinities scrubbed, numbers typed.

    ``fields`` is the sorted (name, all_numeric) list from
    :func:`typed_fields`; a numeric field becomes ``double``, every other field
    stays text, and so do those in ``as_text``, such as postal codes whose
    leading zeros count. Columns are named by :func:`field_columns`.
    """
    names, text = field_columns([f for f, _ in fields], keep), set(as_text)
    cols = [F.col(k) for k in keep]
    for field, numeric in fields:
        v = scrub_infinity_text(F.col(record)[field])
        number = v.try_cast("double")
        typed = F.when(F.abs(number) != float("inf"), number) if numeric and field not in text else v
        cols.append(typed.alias(names[field]))
    return records.select(*cols)
