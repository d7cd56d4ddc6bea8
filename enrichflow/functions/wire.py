"""The JSON wire format of activities, verdicts and enriched records.

Decoding is one ``from_json`` pass with a fixed schema (never inferred). Field names
are matched exactly, so a lower-case ``domain`` is an unknown field. Unquoted field
names are accepted. A record is *corrupt* when the value is missing, is not one JSON
object, a text field holds an object or array, LOCATION is not an object, or a
coordinate is neither a number nor numeric text. Encoding uses ``to_json`` under the
upper-case wire names, which leaves null fields out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichflow.schemas import (ACTIVITY_TAIL_FIELDS, ACTIVITY_TEXT_FIELDS,
                                LOCATION_NUMBER_FIELDS, LOCATION_TEXT_FIELDS)

CORRUPT_FIELD = "_corrupt_record"

JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
}

_ALL_TEXT = ACTIVITY_TEXT_FIELDS + ACTIVITY_TAIL_FIELDS


def _activity_parse_schema(leaf: T.DataType, with_numbers: bool) -> T.StructType:
    loc_fields = [T.StructField(w, leaf) for w, _ in LOCATION_TEXT_FIELDS]
    if with_numbers:
        loc_fields += [T.StructField(w, T.StringType()) for w, _ in LOCATION_NUMBER_FIELDS]
    fields = [T.StructField(w, leaf) for w, _ in ACTIVITY_TEXT_FIELDS]
    fields.append(T.StructField("LOCATION", T.StructType(loc_fields)))
    fields += [T.StructField(w, leaf) for w, _ in ACTIVITY_TAIL_FIELDS]
    return T.StructType(fields)


# Text fields read as strings; numbers are kept as their text and checked later.
ACTIVITY_PARSE_SCHEMA = _activity_parse_schema(T.StringType(), with_numbers=True)
# Same fields as variants: used only to tell an object or array from a string that
# merely starts with '{' or '['.
ACTIVITY_KIND_SCHEMA = _activity_parse_schema(T.VariantType(), with_numbers=False)


def _any(cols: list[Column]) -> Column:
    return F.coalesce(reduce(lambda a, b: a | b, cols), F.lit(False))


def is_json_null_or_empty(value: Column) -> Column:
    """Missing value: SQL null, the empty string, or the JSON literal null."""
    return value.isNull() | (value == F.lit("")) | value.rlike(r"^\s*null\s*$")


# A number as text; a plain cast would also take forms such as 1.5d and NaN.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _parse_wrapped(value: Column, fields: T.StructType) -> Column:
    """``value`` parsed as the only item of an array: see :func:`_is_whole`."""
    wrapper = T.StructType([T.StructField("items", T.ArrayType(fields)), T.StructField(CORRUPT_FIELD, T.StringType())])
    return F.from_json(F.concat(F.lit('{"items":['), value, F.lit("]}")), wrapper, JSON_OPTIONS)


def _is_whole(value: Column, wrapped: str) -> Column:
    """Whether ``value`` is one JSON object with fields of the right kinds and nothing around it.

    The parser stops at an object's end. Inside an array it must go on, so it meets whatever follows.
    Only text that closes the array itself could hide from it; that is an error where one field's
    value is expected, so such texts are parsed once more.
    """
    alone = F.from_json(F.concat(F.lit('{"item":'), value, F.lit("}")), f"item struct<_:string>, {CORRUPT_FIELD} string", JSON_OPTIONS)
    hidden = F.when(value.contains("]") & value.rlike(r"\}\s*\]"), alone[CORRUPT_FIELD].isNotNull()).otherwise(F.lit(False))
    return F.coalesce((F.size(f"{wrapped}.items") == 1) & F.col(f"{wrapped}.{CORRUPT_FIELD}").isNull() & ~hidden, F.lit(False))


# An unquoted number with a fraction or exponent as the value of a text field.
_NUMBER_AS_TEXT = (rf'(?<!\\)("(?:{"|".join(w for w, _ in _ALL_TEXT + LOCATION_TEXT_FIELDS)})"\s*:\s*)'
                   r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])')
# A quick look for one: any such number but a coordinate.
_FRACTION = r'"(?<!TUDE")\s*+:\s*+-?[0-9]++[.eE]'


def _quote_numbers(value: Column) -> Column:
    """Put such numbers in quotes: the parser would turn 1.50 into 1.5."""
    return F.when(value.rlike(_FRACTION), F.regexp_replace(value, _NUMBER_AS_TEXT, '$1"$2"')).otherwise(value)


def decode_activity(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed activity columns, ``no_value`` and ``corrupt`` to ``df``.

    Decoded columns are null on corrupt records. ``has_location`` is true when
    LOCATION is an object; then a missing coordinate is 0.0.
    """
    v = F.col(value)
    parsed = df.withColumn("_w", _parse_wrapped(_quote_numbers(v), ACTIVITY_PARSE_SCHEMA)).withColumn("_j", F.get("_w.items", F.lit(0)))

    text_paths = ([f"_j.{w}" for w, _ in _ALL_TEXT]
                  + [f"_j.LOCATION.{w}" for w, _ in LOCATION_TEXT_FIELDS])
    maybe_nested = _any([F.col(p).startswith("{") | F.col(p).startswith("[")
                         for p in text_paths])
    # The second parse runs only for the rare rows where a text value looks like an
    # object or array; it is never hoisted out of the CASE.
    parsed = parsed.withColumn(
        "_k", F.when(maybe_nested, F.from_json(v, ACTIVITY_KIND_SCHEMA, JSON_OPTIONS)))
    kind_paths = ([f"_k.{w}" for w, _ in _ALL_TEXT]
                  + [f"_k.LOCATION.{w}" for w, _ in LOCATION_TEXT_FIELDS])
    nested_text = _any([F.schema_of_variant(F.col(p)).rlike("^(OBJECT|ARRAY)")
                        for p in kind_paths])

    coords = {name: F.col(f"_j.LOCATION.{w}").try_cast("double")
              for w, name in LOCATION_NUMBER_FIELDS}
    bad_number = _any([F.col(f"_j.LOCATION.{w}").isNotNull()
                       & (coords[name].isNull() | ~F.col(f"_j.LOCATION.{w}").rlike(NUMBER_PATTERN))
                       for w, name in LOCATION_NUMBER_FIELDS])

    no_value = is_json_null_or_empty(v)
    corrupt = no_value | ~_is_whole(v, "_w") | F.col("_j").isNull() | nested_text | bad_number
    parsed = parsed.withColumn("no_value", no_value).withColumn("corrupt", corrupt)

    ok = ~F.col("corrupt")
    has_location = ok & F.col("_j.LOCATION").isNotNull()
    cols = {}
    for w, name in ACTIVITY_TEXT_FIELDS:
        cols[name] = F.when(ok, F.col(f"_j.{w}"))
    cols["has_location"] = F.when(ok, has_location)
    for w, name in LOCATION_TEXT_FIELDS:
        cols[name] = F.when(has_location, F.col(f"_j.LOCATION.{w}"))
    for _, name in LOCATION_NUMBER_FIELDS:
        cols[name] = F.when(has_location, F.coalesce(coords[name], F.lit(0.0)))
    for w, name in ACTIVITY_TAIL_FIELDS:
        cols[name] = F.when(ok, F.col(f"_j.{w}"))
    return parsed.withColumns(cols).drop("_w", "_j", "_k")


def activity_struct(prefix: str = "") -> Column:
    """The typed activity columns as a struct under the wire names."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")
    location = F.when(c("has_location"), F.struct(
        *[c(name).alias(w) for w, name in LOCATION_TEXT_FIELDS],
        *[c(name).alias(w) for w, name in LOCATION_NUMBER_FIELDS]))
    return F.struct(
        *[c(name).alias(w) for w, name in ACTIVITY_TEXT_FIELDS],
        location.alias("LOCATION"),
        *[c(name).alias(w) for w, name in ACTIVITY_TAIL_FIELDS])


def encode_activity(prefix: str = "") -> Column:
    """Wire JSON of a typed activity; null fields are left out."""
    return F.to_json(activity_struct(prefix))


def encode_enriched(suspect: Column, lookup_complete: Column, prefix: str = "") -> Column:
    """Wire JSON of an enriched record: {ACTIVITY, SUSPECT, lookup_complete}."""
    return F.to_json(F.struct(activity_struct(prefix).alias("ACTIVITY"),
                              suspect.alias("SUSPECT"),
                              lookup_complete.alias("lookup_complete")))


_LOCATION_TYPED = T.StructType(
    [T.StructField(w, T.StringType()) for w, _ in LOCATION_TEXT_FIELDS]
    + [T.StructField(w, T.DoubleType()) for w, _ in LOCATION_NUMBER_FIELDS])
_ACTIVITY_TYPED = T.StructType(
    [T.StructField(w, T.StringType()) for w, _ in ACTIVITY_TEXT_FIELDS]
    + [T.StructField("LOCATION", _LOCATION_TYPED)]
    + [T.StructField(w, T.StringType()) for w, _ in ACTIVITY_TAIL_FIELDS])
ENRICHED_SCHEMA = T.StructType([
    T.StructField("ACTIVITY", _ACTIVITY_TYPED),
    T.StructField("SUSPECT", T.BooleanType()),
    T.StructField("lookup_complete", T.BooleanType()),
])


def decode_enriched(df: DataFrame, value: str = "value") -> DataFrame:
    """Typed columns of enriched wire records; a missing boolean reads as false."""
    j = F.from_json(F.col(value), ENRICHED_SCHEMA, {"allowUnquotedFieldNames": "true"})
    out = df.withColumn("_e", j)
    cols = {name: F.col(f"_e.ACTIVITY.{w}") for w, name in _ALL_TEXT}
    cols["has_location"] = F.col("_e.ACTIVITY.LOCATION").isNotNull()
    for w, name in LOCATION_TEXT_FIELDS + LOCATION_NUMBER_FIELDS:
        cols[name] = F.col(f"_e.ACTIVITY.LOCATION.{w}")
    cols["suspect"] = F.coalesce(F.col("_e.SUSPECT"), F.lit(False))
    cols["lookup_complete"] = F.coalesce(F.col("_e.lookup_complete"), F.lit(False))
    return out.withColumns(cols).drop("_e")


# Verdict fields as variants, so the JSON kind of each can be checked exactly.
VERDICT_KIND_SCHEMA = T.StructType([
    T.StructField("domain", T.VariantType()),
    T.StructField("suspect", T.VariantType()),
    T.StructField("timestamp", T.VariantType()),
])

KIND_VERDICT = "verdict"
KIND_DELETE = "delete"
KIND_CORRUPT = "corrupt"


def _variant_kind(col: Column) -> Column:
    return F.regexp_extract(F.schema_of_variant(col), r"^([A-Z]+)", 1)


def decode_verdict(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``kind`` ('verdict', 'delete', 'corrupt'), ``domain``, ``suspect`` and
    ``stamp`` (the JSON ``timestamp`` text) to a verdict changelog.

    A null, empty or JSON-null value deletes. ``suspect`` is true for JSON true or
    the text true in any case, else false. Text fields holding anything but text,
    or a ``suspect`` that is neither boolean nor text, make the record corrupt.
    """
    v = F.col(value)
    out = df.withColumn("_w", _parse_wrapped(v, VERDICT_KIND_SCHEMA)).withColumn("_v", F.get("_w.items", F.lit(0)))
    dk, sk, tk = (_variant_kind(F.col(f"_v.{f}")) for f in ("domain", "suspect", "timestamp"))
    nested = (~F.coalesce(dk.isin("STRING", "VOID", ""), F.lit(True))
              | ~F.coalesce(tk.isin("STRING", "VOID", ""), F.lit(True))
              | ~F.coalesce(sk.isin("BOOLEAN", "STRING", "VOID", ""), F.lit(True)))
    delete = is_json_null_or_empty(v)
    corrupt = ~delete & (~_is_whole(v, "_w") | F.col("_v").isNull() | F.coalesce(nested, F.lit(False)))
    kind = (F.when(delete, F.lit(KIND_DELETE))
            .when(corrupt, F.lit(KIND_CORRUPT))
            .otherwise(F.lit(KIND_VERDICT)))
    out = out.withColumn("kind", kind)
    is_verdict = F.col("kind") == F.lit(KIND_VERDICT)
    suspect_raw = F.col("_v.suspect")
    suspect = (F.when(sk == F.lit("BOOLEAN"), F.variant_get(suspect_raw, "$", "boolean"))
               .when(sk == F.lit("STRING"),
                     F.lower(F.variant_get(suspect_raw, "$", "string")) == F.lit("true"))
               .otherwise(F.lit(False)))
    return out.withColumns({
        "domain": F.when(is_verdict, F.variant_get(F.col("_v.domain"), "$", "string")),
        "suspect": F.when(is_verdict, F.coalesce(suspect, F.lit(False))),
        "stamp": F.when(is_verdict, F.variant_get(F.col("_v.timestamp"), "$", "string")),
    }).drop("_w", "_v")


def encode_verdict(domain: Column, suspect: Column, stamp: Column) -> Column:
    """Wire JSON of a verdict: {"domain", "suspect", "timestamp"}."""
    return F.to_json(F.struct(domain.alias("domain"), suspect.alias("suspect"),
                              stamp.alias("timestamp")))
