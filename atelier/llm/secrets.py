"""Credentials in texts, linked from their parts.

A credential has several parts: an identifier (an access key id, a user name),
a secret, and the endpoint that takes them. Some parts are certain by their
form. Others, like a bare random-looking string or a URL, are weak: they are
reported only where a complementary part lies within ``reach`` characters.

- ``assign``: a value assigned to a name like ``password`` or ``api_key``
- ``access``: an access key id
- ``hex``: 32 or more hexadecimal digits
- ``key`` (weak): 40 random-looking characters near an access key id
- ``user`` (weak): a user name assigned near a certain secret
- ``endpoint`` (weak): a URL with both an identifier and a secret nearby
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.words import text_slices

KINDS = ("assign", "access", "hex", "key", "user", "endpoint")
CERTAIN = KINDS[:3]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_KEY = re.compile(r"(?<![A-Za-z0-9+/=])(?=[^\s]{0,39}[a-z])(?=[^\s]{0,39}[A-Z])(?=[^\s]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_USER = re.compile(r"""(?:user(?:_?name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{2,}""", re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""")

# Every certain part contains one of these; weak parts count only beside certain ones.
_ANY_CERTAIN = r"AKIA|[0-9a-f]{32}|(?i:password|passwd|secret|token|api_?key)"

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

Span = tuple[int, int]


def _near(parts: list[Span], others: list[Span], reach: int) -> list[Span]:
    """The parts that have one of ``others`` within ``reach`` characters; both are in order and disjoint."""
    ends = [end for _, end in others]
    out = []
    for start, end in parts:
        at = bisect_left(ends, start - reach)  # the first that ends late enough
        if at < len(others) and others[at][0] <= end + reach:
            out.append((start, end))
    return out


def _merged(*spans: list[Span]) -> list[Span]:
    """Spans as disjoint intervals in order."""
    out: list[Span] = []
    for start, end in sorted(sum(spans, [])):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def credential_parts(text: str, reach: int) -> list[dict]:
    """All certain parts of one text, and the weak ones that complement others."""
    found = {
        "assign": [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 8],
        "access": [m.span() for m in _ACCESS.finditer(text)],
        "hex": [m.span() for m in _HEX.finditer(text)],
    }
    secrets = _merged(found["assign"], found["hex"])
    if secrets or found["access"]:
        keys = [m.span() for m in _KEY.finditer(text)]
        taken = set(_near(keys, secrets, -1))
        free = [s for s in keys if s not in taken]
        found["key"] = _near(free, found["access"], reach)
        found["user"] = _near([m.span() for m in _USER.finditer(text)], secrets, reach)
        endpoints = [m.span() for m in _ENDPOINT.finditer(text)]
        endpoints = _near(endpoints, _merged(found["access"], found["user"]), reach)
        found["endpoint"] = _near(endpoints, _merged(secrets, found["key"]), reach)
    order = {kind: k for k, kind in enumerate(KINDS)}
    spans = sorted((start, order[kind], end, kind) for kind, all_ in found.items() for start, end in all_)
    return [{"start": start, "end": end, "kind": kind} for start, _, end, kind in spans]


def find_credentials(docs: DataFrame, keep: list[str], text: str = "text", reach: int = 200) -> DataFrame:
    """Credential parts in every text.

    Returns one row per document: the ``keep`` columns in a struct ``row`` (so
    their names cannot clash) and ``spans``, an array of start, end (in
    characters, end exclusive) and kind, by start and then in the order of
    ``KINDS``. A null or empty text has no spans. Repeated rows are all returned.
    """
    found = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                rows = batch.slice(begin, end - begin)
                likely = pc.fill_null(pc.match_substring_regex(rows["text"], _ANY_CERTAIN), False)
                spans = [credential_parts(t.as_py(), reach) if some.as_py() else [] for t, some in zip(rows["text"], likely)]
                yield pa.RecordBatch.from_pydict({"row": rows["row"], "spans": pa.array(spans, _SPANS)})

    row = found.schema["row"].dataType.simpleString()
    return found.mapInArrow(scan, f"row {row}, spans array<struct<start: bigint, end: bigint, kind: string>>")


def credential_report(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Per document: how many certain parts of each kind it holds, and all spans as text."""
    found = find_credentials(docs, ["doc_id"], reach=reach)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    return found.select(
        "row.doc_id", *map(count, CERTAIN), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
