"""Search for secrets in texts: keys with a fixed form, and passwords that are costly to guess."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Kinds of finds, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Words before a value that is meant to stay secret.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api_?key|credentials?|login)["']?\x20*(?:[:=]|\x20is\x20)\x20*["']?([^\s"'<>,;]{8,})""",
    re.IGNORECASE | re.ASCII,
)
_HINTS = ("pass", "pwd", "secret", "token", "apikey", "api_key", "credential", "login")
_TO_HEX = bytes(ord("0") if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))
_DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d)")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qazwsxedcrfvtgbyhnujmikolp", "abcdefghijklmnopqrstuvwxyz")
#: Words that guessers try first, most common first.
COMMON_WORDS = (
    "password pass admin login welcome letmein master secret user test root guest love monkey dragon sunshine princess"
    " football baseball shadow michael jordan superman batman hello freedom whatever summer winter spring autumn"
    " changeme default server system access private public token value example your here none null true false"
    " the and for you with this that from have not are was"
).split()

#: Longer words are not looked up.
LONGEST_WORD = 30


def corpus_words(docs: DataFrame, size: int = 50_000, text_col: str = "text") -> list[str]:
    """The words that guessers try first: ``COMMON_WORDS``, then the ``size`` most frequent words of all texts.

    Words are runs of 3 to ``LONGEST_WORD`` letters, in lower case.  Values in places for credentials
    are not counted, so that no password makes itself a word.
    """
    text = F.lower(F.col(text_col).cast("string"))
    text = F.when(text.rlike("|".join(_HINTS)), F.regexp_replace(text, _CONTEXT.pattern, " ")).otherwise(text)
    counts = docs.select(F.explode(F.split(text, r"[^\p{L}\p{M}\p{N}_]+")).alias("word")).groupBy("word").count()
    counts = counts.where(F.col("word").rlike(rf"^[\p{{L}}\p{{M}}]{{3,{LONGEST_WORD}}}$") & ~F.col("word").isin(COMMON_WORDS))
    return COMMON_WORDS + [r.word for r in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def log_guesses(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the guesses needed for the cheapest way to put ``value`` together.

    The value is cut into listed words, dates, repeats of up to ``LONGEST_WORD`` letters,
    keyboard walks and stretches found only by trying all characters.  Guesses multiply over the
    parts, so the cheapest cut is found from left to right.
    """
    low, n = value.lower(), len(value)
    alphabet = sum(size for size, test in ((26, str.islower), (26, str.isupper), (10, str.isdigit)) if any(map(test, value)))
    alphabet += 33 * any(not c.isalnum() for c in value)
    each = math.log10(max(alphabet, 10))
    dates = {(m.start(), m.end()) for k in range(n) if (m := _DATE.match(low, k))}
    ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]  # by end: start and cost of a part
    for a, b in dates:
        ends[b].append((a, math.log10(365 * 100 if b - a > 4 else 100)))
    for a in range(n):
        for b in range(a + 3, min(n, a + LONGEST_WORD) + 1):
            if (rank := ranks.get(low[a:b])) is not None:
                ends[b].append((a, math.log10(rank + 1) + (0.3 if low[a:b] != value[a:b] else 0)))
        walk = max((_walk(low, a, row) for keys in _ROWS for row in (keys, keys[::-1])), default=0)
        if walk >= 3:
            ends[a + walk].append((a, math.log10(50 * walk)))
    for period in range(1, min(LONGEST_WORD, n // 2) + 1):
        run = 0  # letters that repeat what stands one period before them
        for b in range(period + 1, n + 1):
            run = run + 1 if low[b - 1] == low[b - 1 - period] else 0
            if run >= max(period, 2):
                ends[b].append((b - run, math.log10(run * period)))
    cost = [0.0] * (n + 1)
    for b in range(1, n + 1):
        cost[b] = min([cost[b - 1] + each, *[cost[a] + c + 0.3 for a, c in ends[b]]])
    return cost[n]


def _walk(text: str, start: int, keys: str) -> int:
    """How many characters from ``start`` follow each other in ``keys``."""
    at = keys.find(text[start])
    length = 0
    while at >= 0 and start + length < len(text) and at + length < len(keys) and text[start + length] == keys[at + length]:
        length += 1
    return length


def find_secrets(text: str | None, ranks: dict[str, int], least: float = 10.0) -> list[tuple[str, int, int]]:
    """Finds ``(kind, start, end)`` in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` have a fixed form.  ``guess`` is any other value in a
    place for credentials that takes at least ``10 ** least`` guesses.
    """
    if not text:
        return []
    found = []
    low = text.lower()
    if any(hint in low for hint in _HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
        starts, ends = [a for _, a, _ in found], [b for *_, b in found]
        for m in _CONTEXT.finditer(text):
            before = bisect_left(starts, m.end(1))  # finds don't overlap, so only the last of these can reach the value
            inside = before and m.start(1) < ends[before - 1]
            if not inside and log_guesses(m[1], ranks) >= least:
                found.append(("guess", *m.span(1)))
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if b"0" * 16 in text.encode("latin-1", "replace").translate(_TO_HEX):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def scan_secrets(docs: DataFrame, result: Callable | None = None, schema: str = "", id_col: str = "doc_id", text_col: str = "text",
                 words: list[str] | None = None, least: float = 10.0) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of ``kind, start, end``.

    ``words`` are those that guessers try first, in order.  ``result`` may turn
    a text's finds into other columns, given as ``schema``.  A null or empty
    text has none.  Other columns are ignored.
    """
    ranks = {word: k + 1 for k, word in enumerate(words or COMMON_WORDS)}
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text to scan"))
    schema = schema or "secrets array<struct<kind: string, start: long, end: long>>"
    result = result or (lambda found: {"secrets": [dict(zip(("kind", "start", "end"), f, strict=True)) for f in found]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [result(find_secrets(t, ranks, least)) for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), *[pa.array([m[name] for m in made], kind) for name, kind in kinds]]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, *[name for name, _ in kinds]])

    out = StructType([rows.schema[0], *StructType.fromDDL(schema).fields])
    kinds = [(f.name, f.type) for f in to_arrow_schema(out)][1:]
    return rows.mapInArrow(run, out)
