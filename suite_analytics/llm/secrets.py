"""Find leaked credentials, linking the parts of multipart ones.

Three kinds of span count on their own: assignments to a secret-like name, access
key ids and long hexadecimal strings. Account names, random-looking tokens and
service addresses are harmless alone. They are reported only when a complementary part
lies within the same scope, a stretch of text around them: an interval join of the
identifiers, secrets and endpoints of each document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_id|key_id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.I | re.A)
_TOKEN = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_-]{24,}={0,2}(?![\w+/=-])", re.A)
#: A random-looking token has characters of all of these kinds.
_MIXED = tuple(map(re.compile, ("[0-9]", "[A-Z]", "[a-z]")))
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]{4,}")
#: What a part needs near it: an identifier or endpoint needs a secret, and a secret either of them.
_ROLE = {"assign": "secret", "hex": "secret", "secret": "secret", "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}
_PARTNERS = {"identifier": ("secret",), "endpoint": ("secret",), "secret": ("identifier", "endpoint")}

_SPAN = StructType().add("kind", "string").add("start", "integer").add("end", "integer")


def credential_spans(text: str, scope: int = 200) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding in code points, by start, then in the order of ``KINDS``."""
    strong = []
    if "=" in text or ":" in text:
        strong += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    strong += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    strong += [("hex", *m.span()) for m in _HEX.finditer(text)]
    weak = [("secret", *m.span()) for m in _TOKEN.finditer(text) if all(kind.search(m[0]) for kind in _MIXED)]
    if "=" in text or ":" in text:
        weak += [("identifier", *m.span()) for m in _IDENTIFIER.finditer(text)]
        weak += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    if weak:
        strong += _linked(strong, weak, scope)
    return sorted(strong, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


class _Intervals:
    """Spans that may nest and overlap, by start, with the furthest end up to each."""

    def __init__(self, spans: list[tuple[int, int]]):
        spans = sorted(spans)
        self.starts = [start for start, _ in spans]
        self.furthest = list(accumulate((end for _, end in spans), max))

    def meet(self, start: int, end: int) -> bool:
        """Whether a span shares a position with ``start`` to ``end`` (exclusive)."""
        earlier = bisect_left(self.starts, end)
        return earlier > 0 and self.furthest[earlier - 1] > start


def _linked(strong: list, weak: list, scope: int) -> list:
    """The weak spans that overlap no strong one and have a complementary part at most ``scope`` characters away."""
    taken = _Intervals([span for _, *span in strong])
    free = [w for w in weak if not taken.meet(*w[1:])]
    roles = {r: _Intervals([span for kind, *span in strong + free if _ROLE[kind] == r]) for r in _PARTNERS}
    return [(kind, start, end) for kind, start, end in free
            if any(roles[r].meet(start - scope - 1, end + scope + 1) for r in _PARTNERS[_ROLE[kind]])]


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``docs`` with a column ``spans``: kind, start and end (exclusive) of every finding in ``text``.

    Positions are code points. Null and empty texts have no spans. All rows and columns
    stay as they are; a column already called ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end"), s)) for s in credential_spans(str(t or ""), scope)] for t in batch.column(at).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(span))], names=[*batch.schema.names, "spans"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("spans", ArrayType(_SPAN)))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", scope: int = 200) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; overlapping findings become one."""
    found = find_secrets(docs, scope)
    # The text after the last finding stays; a finding that begins inside an earlier one only extends it.
    step = (
        "aggregate(spans, named_struct('out', '', 'at', 0), (a, s) -> named_struct("
        "'out', if(s.start >= a.at, concat(a.out, substring(text, a.at + 1, s.start - a.at), :mark), a.out),"
        "'at', greatest(a.at, s.end)), a -> concat(a.out, substring(text, a.at + 1)))"
    ).replace(":mark", "'" + mark.replace("\\", "\\\\").replace("'", "\\'") + "'")
    return found.withColumn("text", F.when(F.size("spans") > 0, F.expr(step)).otherwise(F.col("text"))).drop("spans")
