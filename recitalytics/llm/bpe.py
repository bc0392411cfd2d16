"""Byte-pair encoding and decoding of whole texts.

Each piece of a text is encoded with one dynamic program over its prefixes.
The encoding of a prefix ends in exactly one token, and that token is the one
suffix of the prefix that can follow the encoding of what stands before it.
An automaton lists the tokens that end at each position, a test of adjacent
tokens picks the right one, and back-pointers from the end give the ids.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from array import array

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from recitalytics.llm.tasks import text_column

#: How byte-level tokenizers split a text before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The same for texts of Latin-1 characters, in the standard library's faster dialect.
_L, _N, _S = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
SPLIT_LATIN = rf" ?[{_L}]+| ?[{_N}]+|'(?:[sdmt]|ll|re|ve)| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"


#: Longer pieces are encoded afresh each time; they rarely come again.
LONG = 64


class Memo(dict):
    """Results of ``make`` by key, in bounded memory.

    When full, the entries become the older generation, from which keys still
    in use move back; the generation before it is dropped.
    """

    def __init__(self, make, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        if len(key) > LONG:
            return self.make(key)
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _bytes_by_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of a byte-level BPE ``tokenizer.json``: of its tokens by their bytes, and of its added tokens."""
    spec = json.loads(tokenizer_json)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError("only byte-level BPE without a normalizer is supported")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("added tokens that take in their surroundings are not supported")
    byte = _bytes_by_character()
    ids = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
    return ids, {t["content"]: t["id"] for t in spec["added_tokens"]}


class Codec:
    """Encoder and decoder for the contents of a byte-level BPE ``tokenizer.json``.

    Ids travel as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str):
        ids, self.added = vocabulary(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self.text_of = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.added.items()}

        self.rank: dict[tuple[int, int], int] = {}
        self.made_from: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = (model["vocab"][x] for x in (left, right))
            self.rank[a, b] = rank
            self.made_from[model["vocab"][left + right]] = (rank, a, b)

        #: Tokens that their own text is encoded as; no other token can end an encoding.
        self.whole = {
            t: i for t, i in ids.items()
            if len(t) == 1 or (i in self.made_from and self._stay_apart(*self.made_from[i][1:], self.made_from[i][0]))
        }
        self.endings = ahocorasick.Automaton()
        for t, i in self.whole.items():
            self.endings.add_word(t.decode("latin-1"), (len(t), i))
        self.endings.make_automaton()

        self.split = regex.compile(SPLIT).findall
        self.split_latin = re.compile(SPLIT_LATIN).findall
        self.split_slowly = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.find_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.neighbours = Memo(lambda pair: self._stay_apart(*pair), 100_000)
        self.pieces = Memo(self._encode_piece, 400_000)

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether merging leaves the boundary between two adjacent tokens alone (before rank ``until``).

        It takes the merges that made the two tokens back, latest first.  At
        each moment two smaller tokens touch the boundary; had they a merge due
        before the next step was, the boundary would be gone.  Of merges of
        equal rank the left one comes first.
        """
        while True:
            due = self.rank.get((left, right))
            if due is not None and due < until:
                return False
            rank_l, _, inner_l = self.made_from.get(left, (-1, 0, 0))
            rank_r, inner_r, _ = self.made_from.get(right, (-1, 0, 0))
            if rank_l < 0 and rank_r < 0:
                return True
            if rank_l > rank_r:
                until, left = rank_l, inner_l
            else:
                until, right = rank_r + 0.5, inner_r

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        token = self.whole.get(data)
        if token is not None:
            return token.to_bytes(4, "little")
        neighbours = self.neighbours
        last, length = [0] * (len(data) + 1), [0] * (len(data) + 1)  # the last token of each prefix's encoding
        for end, (size, token) in self.endings.iter(data.decode("latin-1")):
            end += 1
            if not length[end] and (end == size or neighbours[last[end - size], token]):
                last[end], length[end] = token, size
        ids, end = [], len(data)
        while end:
            ids.append(last[end])
            end -= length[end]
        return array("I", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the whole text; an added token's text becomes that token."""
        if self.find_added.search(text):
            out, at = [], 0
            for found in self.find_added.finditer(text):
                out += [self.encode(text[at:found.start()]), self.added[found[0]].to_bytes(4, "little")]
                at = found.end()
            return b"".join([*out, self.encode(text[at:])])
        if _is_latin(text):
            pieces = self.split_latin(text)
        elif _unassigned().search(text):
            pieces = [text[start:end] for _, (start, end) in self.split_slowly(text)]
        else:
            pieces = self.split(text)
        return b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.text_of.__getitem__, array("I", ids))).decode("utf-8", "replace")


@functools.cache
def _unassigned() -> re.Pattern:
    """Finds characters that Python's Unicode version does not know.

    Newer versions may call them letters or numbers, and libraries disagree
    there.  Texts with them are split by the tokenizers library itself.
    """
    unknown = [unicodedata.category(chr(code)) == "Cn" for code in range(0x110000)]
    edges = [code for code in range(0x110000) if unknown[code] != (code > 0 and unknown[code - 1])] + [0x110000]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2])) + "]")


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@functools.lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """The codec of a tokenizer, built once per Python process."""
    return Codec(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """Contents of a tokenizer file on the machine that submits the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Adds ``bpe``, a struct of ``n_tokens``, ``ids`` (binary, little-endian
    unsigned 32-bit) and ``decoded``, replacing a column of that name; all
    rows and other columns stay.  A null or empty text has no ids and decodes
    to the empty text.  A text's added tokens, such as an end mark, become
    their ids.  The tokenizer file (a few MB at most) is broadcast.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    returns = "struct<n_tokens: bigint, ids: binary, decoded: string>"
    return docs.withColumn("bpe", text_column(spark, F.col(text), returns, _round_trip, shared))


def _round_trip(tokenizer_json: str):
    own = codec(tokenizer_json)

    def work(texts: pa.Array) -> pa.Array:
        ids = [own.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array([own.decode(i) for i in ids], pa.string()),
            ],
            ["n_tokens", "ids", "decoded"],
        )

    return work
