"""JSON helpers that reproduce Python ``json`` semantics with built-in Spark expressions.

Webhook bodies, payloads and replies are JSON text written by other systems. The
pipeline has to judge them the way a Python service would: ``json.loads`` rejects
trailing data and (here, by decision) repeated keys, Python truthiness decides
fallbacks, and ``str(value)`` decides how ids are printed. Everything below stays
JVM-side (variant functions, regular expressions, higher-order functions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space, as Python's json module defines it.
_WS = "[ \\t\\n\\r]*"
# A JSON string literal; possessive quantifiers keep the regex engine from
# recursing on long strings.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def _single_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing after it.

    ``try_parse_json`` stops after the first value and ignores what follows, while
    Python raises "Extra data". Strings are blanked out, then the bracket depth is
    scanned: the top-level value must close on the last significant character.
    """
    skeleton = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(text, _STRING_LITERAL, "0"), "[ \\t\\n\\r]+", ""),
        "[^\\[\\]{}]+",
        "a",
    )
    flat = skeleton.rlike("^\\{a?\\}$")

    def step(acc: Column, ch: Column) -> Column:
        delta = F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)
        depth = acc["d"] + delta
        return F.struct(
            depth.alias("d"),
            (acc["c"] | (depth == 0)).alias("c"),
            (acc["x"] | acc["c"]).alias("x"),
        )

    scan = F.aggregate(
        F.split(skeleton, ""),
        F.struct(F.lit(0).alias("d"), F.lit(False).alias("c"), F.lit(False).alias("x")),
        step,
        lambda acc: ~acc["x"],
    )
    return F.when(flat, F.lit(True)).otherwise(scan)


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is one strict JSON object, else NULL.

    Strict means: valid JSON, a top-level object, no repeated key (``try_parse_json``
    rejects those) and nothing but white space after the closing brace.
    """
    parsed = F.try_parse_json(text)
    is_object = text.rlike("^" + _WS + "\\{")
    return F.when(parsed.isNotNull() & is_object & _single_value(text), parsed)


def parse_utf8_object(body: Column) -> Column:
    """``parse_object`` over raw bytes that must be valid UTF-8."""
    text = body.cast("string")
    return F.when(F.is_valid_utf8(text), parse_object(text))


def field(doc: Column, name: str) -> Column:
    """The variant value of a top-level key (NULL when missing)."""
    return F.try_variant_get(doc, "$." + name if name.isidentifier() else f"$['{name}']", "variant")


def kind(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(value)


def is_present(value: Column) -> Column:
    """The key exists and is not JSON null."""
    return value.isNotNull() & (kind(value) != "VOID")


def _is_integral(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike("^DECIMAL\\(\\d+,0\\)$")


def is_integer(value: Column) -> Column:
    """The value is a JSON integer (a decimal with no fraction counts, as in pydantic)."""
    return F.coalesce(_is_integral(kind(value)), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(kind(value) == "STRING", F.lit(False))


def py_text(value: Column) -> Column:
    """``str(value)`` as Python prints a decoded JSON value; NULL for missing or null.

    Strings come back unchanged, integers in decimal, booleans as ``True``/``False``.
    Containers fall back to compact JSON text.
    """
    t = kind(value)
    return (
        F.when(value.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), "True").otherwise("False"))
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.to_json(value))
        .otherwise(F.try_variant_get(value, "$", "string"))
    )


def is_truthy(value: Column) -> Column:
    """Python truthiness of a decoded JSON value; missing counts as false.

    ``null``, ``false``, numeric zero, ``""``, ``[]`` and ``{}`` are false; ``"0"`` is true.
    """
    t = kind(value)
    numeric = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    truth = (
        F.when(value.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(numeric, F.try_variant_get(value, "$", "double") != 0)
        .when(t == "STRING", F.length(F.try_variant_get(value, "$", "string")) > 0)
        .when(t.startswith("ARRAY"), F.size(F.try_variant_get(value, "$", "array<variant>")) > 0)
        .when(t.startswith("OBJECT"), F.size(F.try_variant_get(value, "$", "map<string,variant>")) > 0)
        .otherwise(F.lit(True))
    )
    return F.coalesce(truth, F.lit(False))


def compact_json(struct_col: Column) -> Column:
    """Compact JSON text of a struct that keeps NULL fields (``json.dumps`` style)."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def ascii_escape(text: Column) -> Column:
    """Escape every non-ASCII character as ``\\uXXXX`` (``ensure_ascii=True``).

    Characters outside the Basic Multilingual Plane become surrogate pairs, as
    Python writes them. Strings without non-ASCII text skip the per-character pass.
    """
    def esc(ch: Column) -> Column:
        cp = F.ascii(ch)
        hi = F.floor((cp - 0x10000) / 0x400) + 0xD800
        lo = (cp - 0x10000) % 0x400 + 0xDC00
        def four(n: Column) -> Column:
            return F.lower(F.lpad(F.hex(n), 4, "0"))

        return (
            F.when(cp < 0x80, ch)
            .when(cp < 0x10000, F.concat(F.lit("\\u"), four(cp)))
            .otherwise(F.concat(F.lit("\\u"), four(hi), F.lit("\\u"), four(lo)))
        )

    chars = F.split(text, "")
    escaped = F.array_join(F.transform(chars, esc), "")
    return F.when(text.rlike("[^\\x00-\\x7F]"), escaped).otherwise(text)
