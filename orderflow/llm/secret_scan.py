"""Find credentials in texts and link the parts that belong together.

Some secrets are plain from their own form: an assignment to a password-like name, a cloud
access key id, a long run of hex digits. Others are not: a bare 40-character token, a user
or client id, a service address. Those weak candidates are reported only where
complementary parts stand within one scope, a stretch of ``SCOPE`` characters:

* a bare token (``key``) next to an identifier,
* an identifier (``id``) next to a secret,
* an address (``endpoint``) next to both.

Everything is a built-in column function over one row, so scanning needs no shuffle, a text
is read where it lies, and the interval join stays inside its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCOPE = 300
PLACEHOLDER = "[secret]"

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = r"(?i:password|passwd|secret|token|api_?key)" + _VALUE
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KEY = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
IDENTIFIER = r"(?i:access_?key_?id|client_?id|account_?id|user_?name)" + _VALUE
ENDPOINT = r"""https?://[^\x20\x09-\x0D"'<>]+"""

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "key", "id", "endpoint"]
_SPANS = "array<struct<start:int,kind:int,stop:int>>"


def find_spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Start and end (in code points) of every match whose ``group`` has ``least`` characters.

    Spark returns matches without positions. The pieces between the matches give them: a
    match starts after all earlier pieces and matches.
    """
    pieces = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    steps = F.slice(F.arrays_zip(pieces.alias("gap"), hits.alias("hit"), values.alias("value")), F.lit(1), F.size(hits))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        stop = begin + x["hit"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"))
        found = F.when(x["value"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(stop.alias("at"), found.cast(_SPANS).alias("found"))

    found = F.aggregate(steps, start, step, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _near(span: Column, others: Column) -> Column:
    """Whether one of ``others`` lies within ``SCOPE`` characters of ``span`` without being part of it."""
    return F.exists(
        others,
        lambda o: (o["start"] - span["stop"] <= SCOPE)
        & (span["start"] - o["stop"] <= SCOPE)
        & ((o["start"] >= span["stop"]) | (o["stop"] <= span["start"])),
    )


def _outside(spans: Column, taken: Column) -> Column:
    """``spans`` that do not overlap any of ``taken``."""
    return F.filter(
        spans, lambda s: ~F.exists(taken, lambda o: (o["start"] < s["stop"]) & (o["stop"] > s["start"]))
    )


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``secret_spans``, sorted by start and kind.

    A span is ``(start, kind, stop)``: code points, end exclusive, kind an index into
    ``KINDS``. ``base_spans`` holds the secrets plain from their form; ``secret_spans`` adds
    the linked weak candidates. Null and empty texts have no spans. Every row stands for
    itself, and columns of the same names are replaced.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    parts = docs.withColumn(
        "_secret",
        F.struct(
            find_spans(body, ASSIGN, "assign", 1, 8).alias("assign"),
            find_spans(body, ACCESS, "access").alias("access"),
            find_spans(body, HEX, "hex").alias("hex"),
            find_spans(body, IDENTIFIER, "id", 1, 3).alias("id"),
        ),
    ).withColumn("base_spans", F.array_sort(F.concat("_secret.assign", "_secret.access", "_secret.hex")))
    # Only an identifier makes a weak candidate worth looking for.
    some = F.size("_secret.access") + F.size("_secret.id") > 0
    none = F.array().cast(_SPANS)
    parts = parts.withColumn(
        "_weak",
        F.struct(
            F.when(some, _outside(find_spans(body, KEY, "key"), F.col("base_spans"))).otherwise(none).alias("key"),
            F.when(some, find_spans(body, ENDPOINT, "endpoint")).otherwise(none).alias("endpoint"),
            _outside(F.col("_secret.id"), F.col("base_spans")).alias("id"),
        ),
    )
    identifiers = F.concat("_secret.access", "_weak.id")
    secrets = F.concat("_secret.assign", "_secret.hex", "_weak.key")
    linked = F.concat(
        F.filter("_weak.key", lambda s: _near(s, identifiers)),
        F.filter("_weak.id", lambda s: _near(s, secrets)),
        F.filter("_weak.endpoint", lambda s: _near(s, identifiers) & _near(s, secrets)),
    )
    return parts.withColumn(
        "secret_spans", F.when(some, F.array_sort(F.concat("base_spans", linked))).otherwise(F.col("base_spans"))
    ).drop("_secret", "_weak")


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``placeholder``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(placeholder)))
        return F.struct(
            F.greatest(state["at"], s["stop"]).alias("at"), F.concat(state["out"], F.coalesce(gap, F.lit(""))).alias("out")
        )

    cut = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
    )


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every text of ``documents``: counts per plain kind, their digest, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_text(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("secret_spans")).alias("spans"),
    )
