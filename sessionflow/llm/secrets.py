"""Find credentials in texts, also those whose parts are only suspicious together.

Assignments to secret names, access key ids and long hex strings count by themselves. Other login
names, random-looking tokens and endpoints are weak: one is reported only if a complementary part lies
within the same scope, `SCOPE` characters of text around it. Parts that overlap are one thing and don't
support each other, and what stands in an address is part of its path unless a parameter names it as a key.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import documents

SCOPE = 300
#: Kinds in the order in which spans with the same start are listed; the first three stand alone.
KINDS = ("assign", "access", "hex", "login", "random", "endpoint")
#: What must be near a weak part of each kind for it to count.
COMPLEMENTS = {
    "login": ("assign", "digest", "random"),
    "random": ("access", "login", "endpoint"),
    "endpoint": ("assign", "digest", "random"),
}

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LOGIN = re.compile(
    r"""(?:client_?id|access_?key_?id|user_?name|account|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}""", re.ASCII | re.IGNORECASE
)
RANDOM = re.compile(r"[A-Za-z0-9+/]{32,}={0,2}")
ADDRESS = re.compile(r"https?://[^\s\"'<>]{4,}")
KEY_PARAMETER = re.compile(r"[?&;#][\w.-]*(?:key|token|secret|sig|signature|auth|pass|password|credential)=$", re.ASCII | re.IGNORECASE)
#: So many characters before a value are searched for the name of its parameter.
NAME_LENGTH = 60

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
]))


def _looks_random(token: str) -> bool:
    """Digits and letters of both cases, as generated keys have and words have not."""
    return any(map(str.isdigit, token)) and any(map(str.isupper, token)) and any(map(str.islower, token))


def _outside(spans: list[tuple[int, int]], addresses: list[tuple[int, int]], text: str) -> list[tuple[int, int]]:
    """The ranges that are not part of an address, or are the value of one of its parameters for keys."""
    def free(span: tuple[int, int]) -> bool:
        after = bisect_right(addresses, span[0], key=lambda address: address[0])
        inside = after > 0 and span[0] < addresses[after - 1][1]
        return not inside or KEY_PARAMETER.search(text[max(0, span[0] - NAME_LENGTH) : span[0]]) is not None

    return [span for span in spans if free(span)]


def find_parts(text: str) -> dict[str, list[tuple[int, int]]]:
    """Ranges of characters by kind, weak ones included, each list in order.

    `digest` has the hex strings that can support a weak part. An endpoint ends before its parameters.
    """
    lower = text.lower()
    addresses = [m.span() for m in ADDRESS.finditer(text)]
    parts = {
        "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        if any(name in lower for name in ASSIGN_NAMES) else [],
        "access": [m.span() for m in ACCESS.finditer(text)],
        "hex": [m.span() for m in HEX.finditer(text)],
        "random": _outside([m.span() for m in RANDOM.finditer(text) if _looks_random(m[0])], addresses, text),
        "endpoint": [(start, start + len(text[start:end].partition("?")[0])) for start, end in addresses],
        "login": [],
    }
    parts["digest"] = _outside(parts["hex"], addresses, text)
    if any(parts[kind] for kind in COMPLEMENTS["login"]):
        parts["login"] = [m.span() for m in LOGIN.finditer(text)]
    return parts


def _near(span: tuple[int, int], others: list[tuple[int, int]]) -> bool:
    """Whether one of the other ranges, which are in order and don't overlap, lies beside this one within the scope."""
    left = bisect_right(others, span[0], key=lambda other: other[1])
    right = bisect_left(others, span[1], key=lambda other: other[0])
    return (left > 0 and others[left - 1][1] >= span[0] - SCOPE) or (right < len(others) and others[right][0] <= span[1] + SCOPE)


def link_parts(parts: dict[str, list[tuple[int, int]]]) -> list[tuple[str, int, int]]:
    """All strong ranges, and the weak ones that have a complement in their scope, by start and kind."""
    found = [
        (start, KINDS.index(kind), end)
        for kind in KINDS
        for start, end in parts[kind]
        if kind not in COMPLEMENTS or any(_near((start, end), parts[other]) for other in COMPLEMENTS[kind])
    ]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """`kind`, `start` and `end` (code points, end exclusive) of the secrets in each text; none in null."""
    rows = [
        [dict(zip(("kind", "start", "end"), span, strict=True)) for span in link_parts(find_parts(text.as_py() or ""))]
        for text in texts
    ]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, a digest of their spans, and all spans."""
    found = documents(spark, data_dir).select("doc_id", secret_spans("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    strong = F.filter("found", lambda x: x["kind"].isin(*KINDS[:3]))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        (F.size("found") - F.size(strong)).cast("long").alias("n_linked"),
    )
