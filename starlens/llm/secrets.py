"""Find credentials in texts: known forms, and other strings that look randomly made.

Known forms are assignments to password-like names, access key ids, and long
hexadecimal strings. Beyond those, every long token is tested:

* Which encoding does it use? The smallest alphabet that holds it.
* Could a random source over that alphabet have made it? Chi-squared test of
  uniform symbols, runs test around the middle of the alphabet, and serial
  correlation of neighbours. A token that fails one of them is no secret.
* Could ordinary writing have made it? The likelihood ratio of the random
  source to ordinary letter frequencies bounds that probability, and a longer
  token can reach smaller values. Among the tokens of a document, the
  Benjamini-Hochberg rule then keeps the expected share of false finds low.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlens.llm.text import field_type, texts_of

KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")

ALPHABETS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits + "+/-_",
]
#: How often each letter from a to z occurs in English text, in per cent.
LETTER_PERCENT = [
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
    6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07,
]


def _ordinary(c: str) -> float:
    """Probability of a character in ordinary names and words."""
    if c in string.ascii_letters:
        return 0.97 * LETTER_PERCENT[ord(c.lower()) - 97] / 100 * (0.95 if c.islower() else 0.05)
    return 0.02 / 10 if c in string.digits else 0.01 / 4


ORDINARY_LOG = {c: math.log(_ordinary(c)) for c in ALPHABETS[-1]}


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str, alphabet: str) -> float:
    """The smallest p-value of the battery, corrected for its three tests."""
    n, k = len(token), len(alphabet)
    x = np.array([alphabet.index(c) for c in token])
    chi = ((np.bincount(x, minlength=k) - n / k) ** 2).sum() * k / n
    # Wilson and Hilferty's normal approximation of the upper tail.
    third = 2 / (9 * (k - 1))
    uniform = 0.5 * math.erfc(((chi / (k - 1)) ** (1 / 3) - 1 + third) / math.sqrt(2 * third))
    high = x >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    runs = 0.0
    if a and b:
        mean = 2 * a * b / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = _two_sided((int((high[1:] != high[:-1]).sum()) + 1 - mean) / spread)
    centred = x - x.mean()
    serial = _two_sided((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9) * math.sqrt(n))
    return min(1.0, 3 * min(uniform, runs, serial))


def chance_of_ordinary(token: str, alphabet: str) -> float:
    """A bound on the probability that ordinary writing looks as random as this token."""
    if token.isupper():
        token = token.lower()
    return math.exp(min(0.0, sum(ORDINARY_LOG[c] for c in token) + len(token) * math.log(len(alphabet))))


def random_tokens(text: str, fdr: float, level: float) -> list[tuple[int, int]]:
    """Spans of the tokens of one text that are judged random, at false-discovery rate ``fdr``."""
    tested = []
    for m in TOKEN.finditer(text):
        token = m[0]
        if not any(c in string.ascii_letters for c in token):
            continue  # numbers are no keys, random or not
        alphabet = next(a for a in ALPHABETS if not set(token).difference(a))
        p = chance_of_ordinary(token, alphabet) if randomness(token, alphabet) >= level else 1.0
        tested.append((p, m.start(), m.end()))
    tested.sort()
    passing = [i for i, t in enumerate(tested, 1) if t[0] <= fdr * i / len(tested)]
    return [(start, end) for _, start, end in tested[: passing[-1] if passing else 0]]


def find_secrets(text: str, fdr: float = 0.01, level: float = 0.001) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of each secret in a text, in code points, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = list(found)
    found += [
        (start, 3, end)
        for start, end in random_tokens(text, fdr, level)
        if not any(start < e and s < end for s, _, e in known)
    ]
    return sorted(found)


def scan_secrets(
    docs: DataFrame, fdr: float = 0.01, level: float = 0.001, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, spans) for each row; spans is an array of (kind, start, end), ordered by start and kind.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; positions count
    code points, the end is exclusive. A random token that overlaps a known
    form is reported once, as the known form. NULL and empty texts have no
    spans; repeated rows are scanned each. Other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(text.as_py(), fdr, level)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    texts = texts_of(docs, id_col, text_col)
    return texts.mapInArrow(
        run, f"doc_id {field_type(texts, 'doc_id')}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
