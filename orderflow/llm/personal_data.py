"""Find mail addresses, IP addresses, card numbers and phone numbers, plain or disguised.

Patterns find the plain forms. People also write ``name (at) host dot com``, leave the plus
off a phone number or put dots into a card number. A character tagger learns such forms from
the plain ones: labelled spans of the corpus are rewritten as people disguise them. What it
finds counts if it is valid once the disguise is taken off, so that prices and order numbers
stay.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import textblocks as tb
from orderflow.llm.span_tagger import TRAINED_WINDOW, Span, Tagger, signs

# In the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone"]
SAMPLED_DOCUMENTS = 2000
WINDOWS = 6000
BLOCK_BYTES = 1 << 18

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_OTHER = re.compile(r"[^0-9]+")

# Disguises: "@" and "." as words or in brackets, and the signs that may part digits.
_AT = re.compile(r"\s*[(\[{<]\s*(?:at|@)\s*[)\]}>]\s*", re.IGNORECASE)
_DOT = re.compile(r"\s*[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*|\s+dot\s+|\s+\.\s+", re.IGNORECASE)
_AT_WORD = re.compile(r"\s+at\s+", re.IGNORECASE)
_MAIL = re.compile(r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_FOUR = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
_CARD_PARTS = re.compile(r"[0-9]{4}(?:(?:[./_-]|\x20{1,2})[0-9]{2,7}){2,4}")
_PHONE_PARTS = re.compile(r"\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}\(?[0-9]{2,8}\)?){2,5}")

_SPANS = "array<struct<start:int,kind:int,stop:int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans found by their patterns, by start and kind.

    Matches of a kind never overlap, and one that fails its check is not tried again in part.
    The time grows with the length of a text alone, also where it is one long run.
    """
    found: list[Span] = []
    free = 0
    for host in _HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > free and text[start - 1] in _NAME:
            start -= 1
        if start < host.start():
            found.append((start, 0, host.end()))
            free = host.end()
    if not _DIGIT.search(text):
        return found
    for hit in _IP.finditer(text):
        parts = [part.lstrip("0") for part in hit.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((hit.start(), 1, hit.end()))
    for hit in _CARD.finditer(text):
        if hit.end() - hit.start() >= 12:
            digits = _OTHER.sub("", hit.group())
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((hit.start(), 2, hit.end()))
    for hit in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_OTHER.sub("", hit.group())) <= 15:
            found.append((hit.start(), 3, hit.end()))
    return sorted(found)


def valid(kind: int, value: str) -> bool:
    """Whether ``value`` is of its kind once its disguise is taken off."""
    if kind == 0:
        host = _DOT.sub(".", value)
        # "at" as a plain word counts only where the dots are words too.
        return bool(_MAIL.fullmatch(_AT_WORD.sub("@", host) if host != value else _AT.sub("@", value)) or _MAIL.fullmatch(_AT.sub("@", host)))
    if kind == 1:
        plain = _DOT.sub(".", value)
        return bool(_FOUR.fullmatch(plain)) and all(int(part) <= 255 for part in plain.split("."))
    digits = _OTHER.sub("", value)
    if kind == 2:
        return 12 <= len(digits) <= 19 and bool(_CARD_PARTS.fullmatch(value)) and luhn(digits)
    return 9 <= len(digits) <= 15 and bool(_PHONE_PARTS.fullmatch(value))


def disguise(kind: int, value: str, rng: random.Random) -> str:
    """A plain value as somebody may write it to hide it, or out of habit."""
    if kind == 0:
        name, host = value.split("@")
        at, dot = rng.choice([(" (at) ", "."), ("[at]", "."), (" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" {at} ", ".")])
        return name + at + host.replace(".", dot)
    if kind == 1:
        return value.replace(".", rng.choice(["[.]", "(.)", " . ", " dot ", "[dot]"]))
    digits = _OTHER.sub("", value)
    if kind == 2:
        return rng.choice([".", "/", "_", "  "]).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    code, own = ("", digits[-10:]) if rng.random() < 0.7 else ("00" + digits[:-9] + " ", digits[-9:])
    sign = rng.choice("-./ ")
    area = own[:3] if rng.random() < 0.6 else f"({own[:3]})"
    return code + area + rng.choice([sign, " "]) + own[3:6] + sign + own[6:]


def _decoy(rng: random.Random) -> str:
    """Something with digits, "at" or "dot" that is no personal data."""
    n = rng.randrange
    return rng.choice(
        [f"{n(1900, 2100)}-{n(1, 13):02}-{n(1, 29):02}", f"{n(24)}:{n(60):02}", f"{n(1000)}.{n(100):02}", f"v{n(9)}.{n(20)}.{n(9)}",
         f"{n(999)},{n(1000):03}", str(n(10 ** n(1, 17))), f"at {n(12)}", "at the", "a dot", f"{n(99)} / {n(99)}", f"No. {n(10**6)}", "(at) once"]
    )


def training_windows(texts: list[str], spans: list[list[Span]], windows: int = WINDOWS, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Signs and labels of windows around labelled spans, most of them rewritten in disguise.

    A third of the windows hold decoys instead. Without any span both are empty.
    """
    rng = random.Random(seed)
    known = [(text, span) for text, own in zip(texts, spans, strict=True) for span in own]
    codes, labels = np.zeros((windows if known else 0, TRAINED_WINDOW), np.uint8), np.zeros((windows if known else 0, TRAINED_WINDOW), np.uint8)
    kinds = [[x for x in known if x[1][1] == k] for k in range(len(KINDS))]
    kinds = [own for own in kinds if own]
    for row in range(len(codes)):
        text, (start, kind, stop) = rng.choice(rng.choice(kinds))
        value, label = text[start:stop], kind + 1
        shape = rng.random()
        if shape < 0.33:
            value, label = _decoy(rng), 0
        elif shape < 0.8:
            value = disguise(kind, value, rng)
        ahead = text[max(0, start - rng.randrange(TRAINED_WINDOW)) : start]
        # Context of other texts keeps the tagger from learning what usually stands around.
        after = rng.choice(texts)
        at = rng.randrange(len(after) + 1)
        window = ahead + value + (text[stop:] if rng.random() < 0.5 else " " + after[at : at + TRAINED_WINDOW])
        code = signs(window[:TRAINED_WINDOW])
        codes[row, : len(code)] = code
        labels[row, len(ahead) : len(ahead) + len(value)] = label
        for other_start, other, other_stop in plain_spans(window[:TRAINED_WINDOW]):
            labels[row, other_start:other_stop] = other + 1
    return codes, labels


def train_tagger(texts: list[str], spans: list[list[Span]]) -> Tagger | None:
    """A tagger for disguised forms of the labelled ``spans``; none if there are no spans."""
    codes, labels = training_windows(texts, spans)
    if not len(codes):
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(codes, labels)
    return tagger


def _whole(text: str, start: int, stop: int) -> tuple[int, int]:
    """The span grown to whole words, without spaces and marks around it."""
    while start and text[start].isalnum() and text[start - 1].isalnum():
        start -= 1
    while stop < len(text) and text[stop - 1].isalnum() and text[stop].isalnum():
        stop += 1
    while start < stop and not (text[start].isalnum() or text[start] == "("):
        start += 1
    while start < stop and not (text[stop - 1].isalnum() or text[stop - 1] == ")"):
        stop -= 1
    return start, stop


def disguised_spans(texts: list[str], plain: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Valid spans that ``tagger`` finds outside the ``plain`` ones of every text."""
    found = []
    for text, own, tagged in zip(texts, plain, tagger.spans(texts), strict=True):
        extra: list[Span] = []
        for start, label, stop in tagged:
            start, stop = _whole(text, start, stop)
            taken = any(a < stop and start < b for a, _, b in own + extra)
            if not taken and stop - start <= 200 and valid(label - 1, text[start:stop]):
                extra.append((start, label - 1, stop))
        found.append(extra)
    return found


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, plain_spans, all_spans`` of every row; ``all_spans`` adds what ``tagger`` finds.

    A span is ``(start, kind, stop)`` in code points, end exclusive, with ``kind`` an index into
    ``KINDS``; spans are sorted by start and kind. Null and empty texts have none, and rows
    that repeat are each scanned.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            for first, end, _, _ in tb.blocks(batch.column(1), BLOCK_BYTES):
                rows = batch.slice(first, end - first)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                plain = [plain_spans(t) for t in texts]
                extra = disguised_spans(texts, plain, tagger) if tagger else [[] for _ in texts]
                columns = [[[dict(zip(("start", "kind", "stop"), s)) for s in own] for own in found]
                           for found in (plain, [sorted(a + b) for a, b in zip(plain, extra)])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(c, kind) for c in columns)], names=[key, "plain_spans", "all_spans"]
                )

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, plain_spans {_SPANS}, all_spans {_SPANS}"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(scan, schema)


def labelled_sample(docs: DataFrame, text: str = "text", documents: int = SAMPLED_DOCUMENTS) -> tuple[list[str], list[list[Span]]]:
    """Texts of up to ``documents`` rows that hold plain personal data, with its spans."""
    marks = r"[A-Za-z0-9]@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]{12}|[0-9]\.[0-9]+\.[0-9]+\.[0-9]"
    rows = docs.select(F.col(text).cast("string").alias("t")).where(F.col("t").rlike(marks)).limit(documents).collect()
    # Long texts serve by the stretch around their first hit.
    texts = []
    for row in rows:
        first = min((s[0] for s in plain_spans(row["t"])), default=0)
        texts.append(row["t"][max(0, first - 500) : first + 500])
    return texts, [plain_spans(t) for t in texts]


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of ``documents``: plain forms counted per kind, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(*labelled_sample(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(span_text(F.col("plain_spans")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("all_spans")).alias("spans"),
    )
