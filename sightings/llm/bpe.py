"""Byte-pair encoding of whole texts to the exact ids of a tokenizer file, and back.

A word's encoding is found by dynamic programming over its prefixes. Every prefix has exactly
one encoding, so it is enough to keep the last token of each. An Aho-Corasick automaton gives
the tokens that end at a position. The right one is the token that may follow the last token
of the prefix before it: no merge joins the two at any time before both are complete. Following
the last tokens back from the end gives the ids, in time linear in the word's length.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from sightings.llm.arrow import per_value
from sightings.llm.automaton import Automaton
from sightings.llm.memo import Memo
from sightings.session import ship_package

WORD_END = "</w>"
_END = "\0"
#: Characters that str.split() takes for white space and the tokenizer doesn't.
_NOT_SPACE = regex.compile(r"[\x1c-\x1f]")
_CHUNKS = regex.compile(r"\P{White_Space}+")
# The split pattern of the tokenizer file, with its white space spelled out.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
CACHED_CHUNKS = 200_000
CACHED_WORDS = 100_000
CACHED_PAIRS = 500_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the tokenizer's vocabulary."""
    letters = {b: chr(b) for r in (range(33, 127), range(161, 173), range(174, 256)) for b in r}
    others = (b for b in range(256) if b not in letters)
    return letters | {b: chr(256 + i) for i, b in enumerate(others)}


class PairEncoder:
    """Encodes as the tokenizer file says.

    White space only separates tokens, so the results for each stretch between are kept.
    """

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.letters = byte_letters()
        self.tokens = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.size = 1 + max(self.tokens)
        self.rank: dict[int, int] = {}
        #: Of each merged token: when it is formed, and from which two.
        self.formed: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            a, b = vocabulary[left], vocabulary[right]
            self.rank.setdefault(a * self.size + b, rank)
            self.formed.setdefault(vocabulary[left + right], (rank, a, b))
        self.may_follow: dict[int, bool] = {}
        self.words = Memo(self.ids_of, CACHED_WORDS)
        self.chunks = Memo(self.encode_chunk, CACHED_CHUNKS)
        pieces = {}
        for token, i in vocabulary.items():
            # A token that its own merges never reach can't occur in an encoding.
            if i in self.formed and not self.stay_apart(*self.formed[i][1:]):
                continue
            key = token[: -len(WORD_END)] + _END if token.endswith(WORD_END) else token
            pieces[key] = len(key), i
        self.automaton = Automaton(pieces)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens while they are being formed.

        Goes back in time from the finished tokens. Merges run in order of rank, and those of
        one rank from left to right.
        """
        base = (-1, -1, -1)
        while True:
            (a, _, inner), (b, outer, _) = self.formed.get(left, base), self.formed.get(right, base)
            if a < 0 and b < 0:
                return True
            if a > b:
                left, limit = inner, a
            else:
                right, limit = outer, b + 1
            if self.rank.get(left * self.size + right, limit) < limit:
                return False

    def compatible(self, pair: int) -> bool:
        """Whether the encoding of two tokens' joined text is these two tokens."""
        if len(self.may_follow) >= CACHED_PAIRS:
            self.may_follow.clear()
        fits = self.may_follow[pair] = pair not in self.rank and self.stay_apart(*divmod(pair, self.size))
        return fits

    def ids_of(self, word: str) -> array:
        text = word.encode().decode("latin-1").translate(self.letters) + _END
        size, may_follow, automaton = self.size, self.may_follow, self.automaton
        last, state = [(0, 0)], ""
        for at, char in enumerate(text, 1):
            state, endings = automaton[state + char]
            for ending in endings:
                length, token = ending
                if length == at:
                    break
                pair = last[at - length][1] * size + token
                fits = may_follow.get(pair)
                if fits is None:
                    fits = self.compatible(pair)
                if fits:
                    break
            last.append(ending)
        ids, at = [], len(text)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return array("I", ids[::-1])

    def encode_chunk(self, chunk: str) -> tuple[bytes, str]:
        ids = array("I")
        # Each capital sigma on its own: str.lower() alone would look at its neighbours.
        for word in _WORDS.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()):
            ids += self.words[word]
        return packed(ids), " ".join([self.tokens[i] for i in ids])

    def pieces(self, text: str) -> list[tuple[bytes, str]]:
        chunks = _CHUNKS.findall(text) if _NOT_SPACE.search(text) else text.split()
        return [self.chunks[chunk] for chunk in chunks]

    def encode(self, text: str | None) -> dict:
        found, at = [], 0
        for special in self.special_pattern.finditer(text or "") if self.special_pattern else ():
            found += self.pieces(text[at : special.start()])
            found.append((packed(array("I", [self.special[special[0]]])), special[0]))
            at = special.end()
        found += self.pieces((text or "")[at:])
        return {
            "ids": b"".join([ids for ids, _ in found]),
            "decoded": " ".join([tokens for _, tokens in found if tokens]),
        }

    def decode(self, ids: bytes | None) -> str:
        numbers = array("I", ids or b"")
        if packed(numbers) != (ids or b""):
            numbers.byteswap()
        return " ".join([self.tokens[i] for i in numbers])


def packed(ids: array) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    import sys

    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: bytes) -> PairEncoder:
    """Built once per Python worker."""
    return PairEncoder(tokenizer_json)


def _shared(spark: SparkSession, tokenizer_file: str):
    ship_package(spark)
    with open(tokenizer_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """A struct of `ids` (binary: 4 little-endian bytes each) and `decoded` for each whole text.

    Special tokens' strings in a text become those tokens; none are added. The tokenizer file
    names no decoder, so `decoded` is the tokens themselves, joined by spaces. NULL and empty
    texts have no ids and decode to the empty string.
    """
    shared = _shared(spark, tokenizer_file)
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.string())])
    return per_value(lambda: _encoder(shared.value).encode, "ids binary, decoded string", kind)(text)


def decode(spark: SparkSession, ids: Column, tokenizer_file: str) -> Column:
    """The decoded string of packed ids; NULL decodes to the empty string."""
    shared = _shared(spark, tokenizer_file)
    return per_value(lambda: _encoder(shared.value).decode, "string", pa.string())(ids)


def default_tokenizer_file() -> str:
    """The lower-casing 49k word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
