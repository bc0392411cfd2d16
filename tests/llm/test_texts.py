"""Operators on texts against plain versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import zlib
from array import array

import numpy as np
import pytest
import tokenizers
import xxhash

from recitalytics.llm.bpe import Codec, read_tokenizer
from recitalytics.llm.components import connected_components
from recitalytics.llm.jobs import tokenizer_path
from recitalytics.llm.packing import (
    best_fit_decreasing, fewest_sequences, pack_pieces, token_ids,
)
from recitalytics.llm.secret_scan import find_secrets
from recitalytics.llm.sharding import communication_matrix
from recitalytics.llm.simhash import linked_fingerprints


@pytest.fixture(scope="module")
def reference():
    return tokenizers.Tokenizer.from_file(tokenizer_path())


def test_every_character_is_split_as_the_tokenizers_library_does(reference):
    codec = Codec(read_tokenizer(tokenizer_path()))
    codes = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and not 0xF0000 <= c]
    for i in range(0, len(codes), 2_000):
        text = "".join(f"{chr(c)}'s" for c in codes[i : i + 2_000])
        assert array("I", codec.encode(text)).tolist() == reference.encode(text, add_special_tokens=False).ids, hex(codes[i])


def test_communication_matrix_is_exact():
    rows = np.array([0, 7, 100, 3, 1000])
    matrix = communication_matrix(rows, 8, seed=3)
    assert (matrix.sum(1) == rows).all() and (matrix >= 0).all()
    assert np.ptp(matrix.sum(0)) <= 1


def test_shuffle_is_uniform(spark):
    """Over many seeds each row comes to each shard about equally often."""
    counts = np.zeros((3, 2))
    for seed in range(400):
        matrix = communication_matrix(np.array([1, 1, 4]), 2, seed)
        counts += matrix
    assert np.allclose(counts[:2] / 400, 0.5, atol=0.08) and np.allclose(counts[2] / 400, 2, atol=0.15)


def _plain_fingerprint(text: str) -> int:
    parts = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    if not parts:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + 4]).encode(), 42) for i in range(max(1, len(parts) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    ids = sorted(prints)
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            least = min(component[j] for j in ids if (prints[i] ^ prints[j]).bit_count() <= radius)
            changed |= least < component[i]
            component[i] = least
    return component


def test_trees_that_are_split_lose_no_link(spark):
    draw = np.random.default_rng(1)
    centre = draw.integers(0, 1 << 63, 6)
    points = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centre for a, b in draw.integers(0, 62, (60, 2))}
    prints = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    expected = _plain_components({p: p for p in points}, 4)
    for home_rows in (7, 1000):
        found = connected_components(linked_fingerprints(prints, 4, home_rows))
        assert {r.node: r.component for r in found.collect()} == {
            p: c for p, c in expected.items() if sum(x == c for x in expected.values()) > 1
        }


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        **{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}
    }


def test_secret_forms():
    """All secrets here are invented."""
    key, hexa = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    text = f"é Api_Key = \"abcd1234\" token:short {key} {hexa} PASSWD:'{hexa}'"
    spans = [(k, text[s:e]) for s, e, k in find_secrets(text)]
    assert ("assign", 'Api_Key = "abcd1234') in spans and ("access", key) in spans
    assert spans.count(("hex", hexa)) == 2 and ("assign", f"PASSWD:'{hexa}") in spans


def test_random_strings_are_found_and_ordinary_ones_left_alone():
    """The key is invented."""
    key = "q7ZtR2vLx9KdPm4WcYb8HsNf3JgTa6Ue"
    assert [k for *_, k in find_secrets(f"my key {key} is here")] == ["random"]
    for plain in ("internationalisation-and-localisation", "4111111111111111", "getElementsByClassNameAndTag",
                  "aaaaaaaaaaaaaaaaaaaaaaaa", "docs/reference/operators/index", "SCREAMING_CONSTANT_NAME_HERE", "anticonstitutionnellement",
                  "kraftfahrzeughaftpflichtversicherung", "streichholzschachtel", "electroencefalografista"):
        assert find_secrets(f"see {plain} there") == []


def test_random_values_of_any_name_are_found():
    """The keys are invented."""
    for name in ("AWS_SECRET_ACCESS_KEY", "GITHUB_PAT", "sig"):
        for key in ("q7ZtR2vLx9KdPm4WcYb8HsNf3JgTa6Ue", "wT9/kRz2+LbQ8xVnE5cYp7GdJm3HsAf6UoXi4Nq1Bg=="):
            text = f"export {name}={key} # end"
            assert [(text[s:e], k) for s, e, k in find_secrets(text)] == [(key, "random")]


def test_most_random_keys_are_found_whatever_their_alphabet_and_company():
    """The keys are drawn at random for the test."""
    draw = random.Random(1)
    plain = " ".join(["internationalisation", "verantwortungsbewusstsein", "4111111111111111", "MAX_BYTES_PER_SECOND"] * 50)
    small, digits = string.ascii_lowercase, string.digits
    for signs in (small, small + digits, string.ascii_letters + digits):
        for company in ("", plain):
            keys = ["".join(draw.choices(signs, k=24)) for _ in range(50)]
            found = [[t[s:e] for s, e, _ in find_secrets(t)] for t in (f"{company} {key}" for key in keys)]
            assert sum(f == [key] for f, key in zip(found, keys)) >= 48


def test_endless_white_space_is_tokenized():
    tokenizer = read_tokenizer(tokenizer_path())
    for text in ("a" + "\n" * 1_000_000 + "b", " " * 1_000_000):
        assert Codec(tokenizer).decode(token_ids(tokenizer, text).tobytes()) == text


def test_groups_that_exchange_pieces_do_not_get_worse(spark):
    draw = np.random.default_rng(2)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(draw.integers(20, 70, 400))]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    results = [pack_pieces(pieces, 100, group_rows=40, exchanges=n).collect() for n in (0, 2)]
    alone, exchanged = (len({r.sequence_id for r in x}) for x in results)
    assert exchanged <= alone and sorted(r.doc_id for r in results[1]) == list(range(400))


def test_bounds_never_exceed_a_packing():
    draw = np.random.default_rng(4)
    assert fewest_sequences(np.array([60, 60, 60]), 100) == 3  # the sum alone would allow 2
    for _ in range(200):
        lengths = np.sort(draw.integers(1, 101, draw.integers(1, 40)))[::-1]
        number, offset = best_fit_decreasing(lengths, 100)
        assert fewest_sequences(lengths, 100) <= number.max() + 1
        assert all(lengths[number == n].sum() <= 100 for n in range(number.max() + 1))


def test_tokenizer_folder_is_a_setting():
    assert tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
