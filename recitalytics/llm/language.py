"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs.  A trigram's vector binds those of
its letters, permuted by their place, by multiplication; a text's vector
bundles its trigrams by addition.  A language's prototype bundles its texts,
and a text goes to the language with the closest prototype by cosine.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.tasks import map_tables, text_column

#: Trigrams are bundled this many kinds at a time, whatever the script and length of the texts.
DIMENSIONS, SEED, KINDS_AT_ONCE = 512, 11, 8_192
LETTER_BITS = 21


@functools.cache
def _letters() -> np.ndarray:
    """The small form of every letter by code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


@functools.lru_cache(40_000)
def letter_vector(letter: int) -> np.ndarray:
    """The vector of signs of a letter, drawn from its code point; 0 stands for a gap."""
    return np.random.default_rng([SEED, letter]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def trigram_vectors(kinds: np.ndarray) -> np.ndarray:
    """The letters' vectors of each trigram, permuted by their place and bound."""
    places = [(kinds >> shift) & (2**LETTER_BITS - 1) for shift in (2 * LETTER_BITS, LETTER_BITS, 0)]
    bound = np.ones((len(kinds), DIMENSIONS), np.int8)
    for turn, letters in zip((2, 1, 0), places):
        known, which = np.unique(letters, return_inverse=True)
        bound *= np.stack([np.roll(letter_vector(int(x)), turn) for x in known])[which]
    return bound


def trigrams(text: str) -> np.ndarray:
    """The trigrams of a whole text as numbers, in which anything between letters is one gap."""
    letters = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    letters = letters[np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))]
    return (letters[:-2] << 2 * LETTER_BITS) | (letters[1:-1] << LETTER_BITS) | letters[2:]


def text_vectors(texts: list[str]) -> np.ndarray:
    """The bundled vector of each text, of length 1; all 0 for a text without letters."""
    counted = [np.unique(trigrams(t), return_counts=True) for t in texts]
    found = np.concatenate([kinds for kinds, _ in counted])
    times = np.concatenate([n for _, n in counted])
    owner = np.repeat(np.arange(len(texts)), [len(n) for _, n in counted])
    order = np.argsort(found, kind="stable")
    found, times, owner = found[order], times[order], owner[order]
    kinds, first = np.unique(found, return_index=True)
    first = np.append(first, len(found))
    bundled = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(kinds), KINDS_AT_ONCE):
        some = kinds[start : start + KINDS_AT_ONCE]
        here = slice(first[start], first[start + len(some)])
        counts = np.zeros((len(texts), len(some)), np.float32)
        counts[owner[here], np.searchsorted(some, found[here])] = times[here]
        bundled += counts @ trigram_vectors(some).astype(np.float32)
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Profiles:
    """Languages with their prototypes, as rows of length 1 around the common centre."""

    languages: list[str]
    centre: np.ndarray
    prototypes: np.ndarray

    def closest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the closest language of each vector, and the cosine."""
        apart = vectors - self.centre
        apart /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)
        cosines = apart @ self.prototypes.T
        best = cosines.argmax(1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def _bundle(at_once: int):
    def work(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for some in _slices(batch, at_once):
                vectors = text_vectors([t or "" for t in some.column("text").to_pylist()])
                for language, vector in zip(some.column("lang").to_pylist(), vectors):
                    total[language] = total.get(language, 0) + vector.astype(float)
        yield pa.table({"lang": pa.array(list(total), pa.string()),
                        "bundle": pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))})

    return work


def _slices(batch, rows: int):
    return (batch.slice(i, rows) for i in range(0, len(batch), rows))


def learn_languages(
    docs: DataFrame, may_learn: Column, texts_per_language: int = 2_000, text: str = "text", lang: str = "lang"
) -> Profiles:
    """Prototypes from texts with a language, where ``may_learn`` holds.

    About ``texts_per_language`` distinct texts of each language are used, picked
    by a hash of the text, each once however many copies there are; null texts
    and languages teach nothing.
    """
    known = docs.where(may_learn & F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    distinct = known.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("texts"))
    sizes = {r["lang"]: r["texts"] for r in distinct.collect()}
    if not sizes:
        return Profiles([], np.zeros(DIMENSIONS), np.zeros((0, DIMENSIONS)))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < share[F.col("lang")]).distinct().repartition(8)
    parts = map_tables(sample, "lang string, bundle array<double>", _bundle, 64).collect()
    languages = sorted({r["lang"] for r in parts})
    bundles = np.array([np.sum([r["bundle"] for r in parts if r["lang"] == x], axis=0) for x in languages])
    unit = bundles.reshape(-1, DIMENSIONS) / np.maximum(np.linalg.norm(bundles.reshape(-1, DIMENSIONS), axis=1, keepdims=True), 1e-9)
    centre = unit.mean(0) if len(unit) > 1 else np.zeros(DIMENSIONS)
    apart = unit - centre
    return Profiles(languages, centre, apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9))


def _identify(profiles: Profiles, at_once: int):
    def work(texts: pa.Array) -> pa.Array:
        names, scores, letters = [], [], []
        for some in _slices(texts, at_once):
            plain = [t or "" for t in some.to_pylist()]
            vectors = text_vectors(plain)
            if profiles.languages:
                best, cosine = profiles.closest(vectors)
            lettered = vectors.any(1)
            letters += lettered.tolist()
            named = lettered & bool(profiles.languages)
            names += [profiles.languages[best[i]] if ok else "und" for i, ok in enumerate(named)]
            scores += [float(cosine[i]) if ok else 0.0 for i, ok in enumerate(named)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(letters, pa.bool_())],
            ["language", "score", "lettered"],
        )

    return work


def language_of(docs: DataFrame, profiles: Profiles, text: str = "text") -> Column:
    """Struct of ``language``, ``score`` (cosine, from 0 to 1) and ``lettered`` of whole texts.

    A null text or one without a letter is not ``lettered``.  Such a text is
    ``und`` with score 0, and so is every text if ``profiles`` has no language.
    """
    returns = "struct<language: string, score: double, lettered: boolean>"
    return text_column(docs.sparkSession, F.col(text), returns, _identify, profiles, 128)
