"""JSON payload decoding with Spark's variant functions.

A payload is *readable* when it is valid UTF-8 holding exactly one JSON value
with only JSON white space around it. ``parse_json`` alone stops after the
first value and ignores what follows, so readability adds a check that
tokenizes the payload inside two array wrappers: ``[v,"#"]`` must hold two
elements and ``[v,"#","#"]`` three. If anything followed the first value, the
wrapper's array either fails to tokenize or closes inside ``v``, and then the
two wrappers give the same count.

Repeated member names keep their last value; the session must have
``spark.sql.variant.allowDuplicateKeys`` set to true when the plan is built
(``tidelog.session.configure`` sets it; the event operators call it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelog.functions.binary import is_utf8

_JSON_SPACE = " \t\n\r"

# The variant schema name Spark gives every JSON integer that fits in 64 bits.
_INTEGER = "BIGINT"


def single_json_value(text: Column) -> Column:
    """True when ``text`` is one JSON value with only white space around it.

    Tokenizing only; combine with ``parse_payload`` for full validation.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit(',"#"]')))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(',"#","#"]')))
    return F.coalesce((one == 2) & (two == 3), F.lit(False))


def parse_payload(value_bytes: Column) -> Column:
    """The payload as a VARIANT when it is readable, else SQL null."""
    text = value_bytes.cast("string")
    return F.when(is_utf8(value_bytes) & single_json_value(text), F.try_parse_json(text))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def lenient_event_type(obj: Column) -> Column:
    """The ``event_type`` member when it is a JSON string, else the empty text."""
    f = F.variant_get(obj, "$.event_type", "variant")
    return F.coalesce(F.when(_kind(f) == "STRING", F.try_variant_get(f, "$", "string")), F.lit(""))


def lenient_user_id(obj: Column) -> Column:
    """The ``user_id`` member when it is a JSON integer within 64 bits, else null."""
    f = F.variant_get(obj, "$.user_id", "variant")
    return F.when(_kind(f) == _INTEGER, F.try_variant_get(f, "$", "bigint"))


def json_kind(value_bytes: Column) -> Column:
    """'object', 'array' or 'scalar' from the first non-space character."""
    first = F.substr(F.ltrim(value_bytes.cast("string"), F.lit(_JSON_SPACE)), F.lit(1), F.lit(1))
    return (F.when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .otherwise(F.lit("scalar")))


def int32_of(f: Column, kind: Column) -> Column:
    """A variant holding a JSON integer within signed 32 bits as INT, else null."""
    n = F.try_variant_get(f, "$", "bigint")
    return F.when((kind == _INTEGER) & n.between(-(2 ** 31), 2 ** 31 - 1), n.cast("int"))


def is_number_kind(kind: Column) -> Column:
    """True for the variant kinds of a JSON number."""
    return (kind == _INTEGER) | (kind == "DOUBLE") | kind.startswith("DECIMAL")


# Members of an accepted event, in the order an array form must hold them.
EVENT_FIELDS = ("event_type", "user_id", "item_id", "timestamp")


def event_member(obj: Column, kind: Column, name: str) -> Column:
    """The member ``name`` of an object, or its position in the array form."""
    idx = EVENT_FIELDS.index(name)
    return F.when(kind == "object", F.variant_get(obj, f"$.{name}", "variant")) \
            .when(kind == "array", F.variant_get(obj, f"$[{idx}]", "variant"))


def shape_ok(obj: Column, kind: Column, text: Column) -> Column:
    """Objects: no member name repeats. Arrays: exactly four elements."""
    keys = F.json_object_keys(text)
    return (F.when(kind == "object", F.size(keys) == F.size(F.array_distinct(keys)))
            .when(kind == "array", F.variant_get(obj, "$[3]", "variant").isNotNull()
                  & F.variant_get(obj, "$[4]", "variant").isNull())
            .otherwise(F.lit(False)))


def payload_number(obj: Column, name: str) -> Column:
    """Floor of a numeric member as an exact BIGINT, or null.

    Integers are taken as they are and decimals are cut at the point with
    no rounding, so a value such as 2.9999999999999999 stays below 3.
    """
    f = F.variant_get(obj, f"$.{name}", "variant")
    k = _kind(f)
    text = F.try_variant_get(f, "$", "string")
    int_part = F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast("bigint")
    has_frac = text.rlike(r"\.[0-9]*[1-9]")
    dec_floor = F.when(text.startswith("-") & has_frac, int_part - 1).otherwise(int_part)
    dbl = F.try_variant_get(f, "$", "double")
    return (F.when(k == _INTEGER, F.try_variant_get(f, "$", "bigint"))
            .when(k.startswith("DECIMAL") & ~text.contains("E"), dec_floor)
            .when(((k == "DOUBLE") | k.startswith("DECIMAL")) & ~F.isnan(dbl) & (F.abs(dbl) < 9.0e18),
                  F.floor(dbl).cast("bigint")))


def member_types(obj: Column, text: Column) -> Column:
    """The top-level members of an object as an array of (field, type).

    Types are string, integer, decimal, boolean, null, object and array; a number
    is an integer if it is written without fraction or exponent. The last member
    of a repeated name counts. Null for other values than objects.
    """
    # Beyond 64 bits a variant doesn't tell 20-digit integers from decimals; the text does.
    written = F.map_entries(F.from_json(text, "map<string,string>"))

    def typed(member: Column) -> Column:
        kind = _kind(member["value"])
        same = F.filter(written, lambda w: w["key"] == member["key"])
        long_number = (kind == "DOUBLE") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
        name = (F.when(kind == _INTEGER, "integer").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                .when(kind == "VOID", "null").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
                .when(long_number & F.element_at(same, -1)["value"].rlike(r"^-?[0-9]+$"), "integer").otherwise("decimal"))
        return F.struct(member["key"].alias("field"), name.alias("type"))

    return F.transform(F.map_entries(F.try_variant_get(obj, "$", "map<string,variant>")), typed)
