"""Secret scans: credentials that stand alone, and weaker parts that count only beside their counterparts.

Three kinds are strong enough by themselves: ``assign`` (a password, token or key with its value), ``access`` (cloud
access ids) and ``hex`` (long hexadecimal strings). A credential may also be spread over several parts: an account
or client name (``identifier``), a random-looking string (``opaque``) and a host or address (``endpoint``). Each of
these alone is ordinary text. An interval join within a scope (a paragraph) reports an opaque string when an
identifier, access id or endpoint lies within reach of it, and then reports those parts as well."""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerforge.llm.texts import map_texts, read_documents, slices

#: The kinds that stand alone, in their order at one position, then the parts that need a counterpart.
KINDS = ("assign", "access", "hex", "identifier", "opaque", "endpoint")
#: Code points between two parts of one credential, at most.
REACH = 200

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")

IDENTIFIER = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id|tenant_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.I | re.A)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}|\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{2,5})?\b|"
                      r"\b(?:host|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?[\w.-]{4,}", re.A)
SCOPE_END = re.compile(r"\n[^\S\n]*\n")


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every credential that stands alone. The keyword test spares most texts the slow pattern."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def near(part: tuple[int, int, int], others: list[tuple[int, int, int]], scopes: list[int]) -> list[tuple[int, int, int]]:
    """The ``others`` (sorted, not overlapping) within reach of a part and in its scope."""
    start, _, end = part
    scope = bisect_left(scopes, start + 1)
    low = scopes[scope - 1] if scope else 0
    high = scopes[scope] if scope < len(scopes) else end + REACH + 1
    at = max(0, bisect_left(others, (max(low, start - REACH),)) - 1)
    found = []
    while at < len(others) and others[at][0] <= min(high, end + REACH):
        other = others[at]
        if other[0] >= low and other[2] + REACH >= start and (other[2] <= start or other[0] >= end):
            found.append(other)
        at += 1
    return found


def linked_spans(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak parts that lie beside their counterparts: opaque strings joined to identifiers, access ids and endpoints."""
    reached = list(accumulate((end for _, _, end in strong), max, initial=0))  # by the strong spans before each one
    opaque = [(m.start(), 4, m.end()) for m in OPAQUE.finditer(text)]
    opaque = [part for part in opaque if reached[bisect_left(strong, (part[2],))] <= part[0]]
    if not opaque:
        return []
    scopes = [m.end() for m in SCOPE_END.finditer(text)]
    access = [part for part in strong if part[1] == 1]
    names = [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
    places = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    found = set()
    for part in opaque:
        beside = [other for others in (access, names, places) for other in near(part, others, scopes)]
        if beside:
            found.update([part, *(other for other in beside if other[1] != 1)])
    return sorted(found)


def find_credentials(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``: kind, start and end (code points, end exclusive) of every credential in the whole text, by
    start, then kind. Null and empty texts have an empty array."""
    def work(texts):
        rows = []
        for text in texts.to_pylist():
            strong = strong_spans(text or "")
            spans = sorted(strong + linked_spans(text or "", strong))
            rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
        return {"spans": pa.array(rows, SPANS)}

    return map_texts(docs, work, "spans array<struct<kind: string, start: int, end: int>>")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def joined(spans) -> F.Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many credentials of each standalone kind it holds, their digest, and all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    alone = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))
    return find_credentials(read_documents(spark, base)).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined(alone), 256).alias("base_sha256"), joined("spans").alias("spans"))


def mask_credentials(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every credential in ``text`` replaced by ``mask``. Overlapping ones share a mask."""
    def masked(text: str) -> str:
        strong = strong_spans(text)
        made, done = [], 0
        for start, _, end in sorted(strong + linked_spans(text, strong)):
            if start >= done:
                made += [text[done:start], mask]
            done = max(done, end)
        return "".join(made) + text[done:]

    def run(batches):
        for part in slices(batches):
            texts = [text and masked(text) for text in part.column("text").to_pylist()]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(run, docs.schema)
