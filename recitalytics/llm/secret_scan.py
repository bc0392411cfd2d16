"""Finding secrets in texts: known forms, and strings that look random.

Known forms are assignments to password-like names, cloud access keys and long
hexadecimal strings.  Other strings are judged over the alphabet of their
inferred encoding.  A string counts as a secret if ordinary writing would hardly
produce its pairs of letters and digits, with the false-discovery rate
controlled over all tested strings of the document, and if no test of a battery
rejects random digits: a chi-squared test of uniform use, a runs test and a
serial-correlation test.  The battery alone would not do: on short strings it
passes about half of ordinary names.
"""

from __future__ import annotations

import math
import re
from functools import cache
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.tasks import text_column

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Strings that the randomness tests look at; "=" only ends them, so that a name and its value are judged apart.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

#: Encodings by their digits, the narrowest first.
ENCODINGS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "letters": "abcdefghijklmnopqrstuvwxyz",
    "LETTERS": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}

#: Assumed shares of small letters, capitals, digits and signs after one of each, in the names, paths and numbers of
#: ordinary writing.  A string starts as after a sign.
MOVES = ((0.94, 0.02, 0.01, 0.03), (0.28, 0.65, 0.02, 0.05), (0.06, 0.04, 0.75, 0.15), (0.55, 0.25, 0.15, 0.05))


def _kind(sign: str) -> int:
    return 0 if sign.islower() else 1 if sign.isupper() else 2 if sign.isdigit() else 3


def letter_shares(words: set[str], unseen: float = 1.0) -> np.ndarray:
    """Share of each letter (column) after a, b, ... z and at the start of a word (row), over words of a to z.

    Each word counts once and each pair ``unseen`` times more, which leaves room for languages with other pairs.
    """
    counts = np.full((27, 26), unseen)
    for word in words:
        codes = np.frombuffer(word.encode(), np.uint8) - 97
        np.add.at(counts, (np.append(26, codes[:-1]), codes), 1)
    return counts / counts.sum(1, keepdims=True)


@cache
def ordinary_pairs() -> dict[str, float]:
    """Logarithm of the chance of each pair's second sign after its first in ordinary writing.

    The letters are those of the language reference that comes with Python: prose and names from programs.
    """
    shares = letter_shares(set(re.findall("[a-z]+", " ".join(topics.values()).lower())))
    signs = sorted(set("".join(ENCODINGS.values())))
    pairs = {}
    for first in signs:
        for second in signs:
            a, b = _kind(first), _kind(second)
            if b < 2:
                goes_on = a < 2 and (a, b) != (0, 1)  # a capital after a small letter starts a word
                share = shares[ord(first.lower()) - 97 if goes_on else 26, ord(second.lower()) - 97]
            else:
                share = 1 / 10 if b == 2 else 1 / 4
            pairs[first + second] = math.log(MOVES[a][b] * share)
    return pairs


def infer_encoding(string: str) -> str | None:
    """The narrowest encoding whose digits cover the string, or none."""
    used = set(string.rstrip("="))
    return next((name for name, digits in ENCODINGS.items() if used <= set(digits)), None)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def looks_random(string: str, digits: str, level: float = 0.001) -> bool:
    """Whether none of the three tests rejects independent, uniform digits (at ``level`` in all)."""
    at = np.array([digits.index(c) for c in string.rstrip("=")], float)
    n, k = len(at), len(digits)
    # Uniform use: chi-squared, made normal by the cube root (Wilson and Hilferty).
    chi = float(((np.bincount(at.astype(int), minlength=k) - n / k) ** 2).sum() * k / n)
    spread = 2 / (9 * (k - 1))
    uniform = ((chi / (k - 1)) ** (1 / 3) - (1 - spread)) / math.sqrt(spread)
    # Runs of digits in the lower and the upper half of the alphabet.
    high = at >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    expected = 2 * a * b / n + 1
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = (1 + int((high[1:] != high[:-1]).sum()) - expected) / math.sqrt(variance) if variance > 0 else math.sqrt(n)
    # Correlation of neighbours.
    centred = at - (k - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / math.sqrt(n - 1) / ((k * k - 1) / 12)
    return min(_two_sided(max(uniform, 0)), _two_sided(runs), _two_sided(serial)) >= level / 3


def ordinary_chance(string: str, digits: str) -> float:
    """Upper bound on the chance that ordinary writing gives a string this much likelier to be random.

    It is the likelihood ratio of ordinary writing to uniform digits, which by
    Markov's inequality bounds that chance; it falls with the string's length.
    """
    body, pairs = string.rstrip("="), ordinary_pairs()
    gain = -len(body) * math.log(len(digits)) - sum(pairs[a + b] for a, b in zip("-" + body, body))
    return math.exp(-max(gain, 0.0))


def random_spans(text: str, false_discoveries: float = 0.001) -> list[tuple[int, int]]:
    """Strings of a text that are taken for random keys.

    Benjamini and Hochberg's rule over the strings that were tested keeps the
    expected share of ordinary ones among the findings below
    ``false_discoveries``.  Plain numbers and strings of no encoding are not tested.
    """
    judged = []
    for found in CANDIDATE.finditer(text):
        encoding = infer_encoding(found[0])
        if encoding not in (None, "decimal"):
            digits = ENCODINGS[encoding]
            chance = ordinary_chance(found[0], digits)
            judged.append((chance if chance < false_discoveries and looks_random(found[0], digits) else 1.0, found.span()))
    judged.sort()
    passing = [i for i, (chance, _) in enumerate(judged, 1) if chance <= false_discoveries * i / len(judged)]
    return sorted(span for _, span in judged[: max(passing, default=0)])


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, end exclusive, by start and then kind as listed here.

    Kinds: ``assign`` (the whole assignment, value of 8 or more characters),
    ``access`` (16 or more), ``hex`` (32 or more) and ``random``, which leaves
    out strings that overlap a span of another kind.
    """
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    known = list(spans)
    for start, end in random_spans(text):
        if all(end <= s or e <= start for s, _, e, _ in known):
            spans.append((start, 3, end, "random"))
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def _scan():
    def work(texts: pa.Array) -> pa.Array:
        found = [find_secrets(t.as_py() or "") for t in texts]
        starts, ends, kinds = zip(*[s for spans in found for s in spans]) if any(found) else ((), (), ())
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum([len(s) for s in found])), pa.int32()),
            pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["kind", "start", "end"],
            ),
        )

    return work


def secret_spans(docs: DataFrame, text: str = "text") -> Column:
    """Array of ``kind``, ``start`` and ``end`` of the secrets in a text column (see ``find_secrets``).

    Whole texts are searched; a null or empty text has no spans.
    """
    return text_column(
        docs.sparkSession, F.col(text), "array<struct<kind: string, start: bigint, end: bigint>>", _scan
    )


def _redact(mark: str):
    def clean(text: str) -> str:
        out, at = [], 0
        for start, end, _ in find_secrets(text):
            if end > at:
                out += [text[at:start], mark] if start >= at else []
                at = end
        return "".join([*out, text[at:]])

    return lambda texts: pa.array([None if t is None else clean(t) for t in texts.to_pylist()], pa.string())


def without_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """All rows and columns, with each secret in the text replaced by ``mark``; null texts stay null."""
    return docs.withColumn(text, text_column(docs.sparkSession, F.col(text), "string", _redact, mark))
