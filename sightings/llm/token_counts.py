"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each position of a word.
Dynamic programming keeps, per position, the best score and the number of pieces that reach
it. Only the count is returned, so no back-pointers or piece strings are stored.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession

from sightings.llm.arrow import per_value
from sightings.llm.automaton import Automaton
from sightings.llm.memo import Memo
from sightings.session import ship_package

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000


def ranked_vocabulary(model_file: str) -> tuple[tuple[str, float], ...]:
    """Pieces of a sentencepiece model that ranks its pieces, with a log-probability each.

    The file gives an order but no probabilities. By Zipf's law the piece of rank r is used
    about 1/r as often as the first, so its score is -log(r).
    """
    import math

    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    return tuple((model.id_to_piece(i), -math.log(r)) for r, i in enumerate(plain, 1))


class UnigramCounter:
    """Numbers of tokens of words and texts.

    A tie between two ways to reach a position goes to the one whose last piece is longest.
    A character that is no piece costs the lowest score less 10 and counts one token for
    each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.automaton = Automaton({piece: (len(piece), score) for piece, score in vocabulary})
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.words = Memo(self.tokens_of, CACHED_WORDS)

    def tokens_of(self, word: str) -> int:
        """Pieces of the best way to write `word`, whose state per position is (score, pieces)."""
        best, state = [(0.0, 0)], ""
        for at, char in enumerate(word, 1):
            state, endings = self.automaton[state + char]
            top, pieces = float("-inf"), 0
            for length, score in endings:
                before, count = best[at - length]
                if before + score > top:
                    top, pieces = before + score, count + 1
            if char not in self.single:
                before, count = best[at - 1]
                if before + self.unknown > top:
                    top, pieces = before + self.unknown, count + len(char.encode())
            best.append((top, pieces))
        return best[-1][1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        words = (text if text.startswith(SPACE) else SPACE + text).split(SPACE)[1:]
        return sum(map(self.words.__getitem__, [SPACE + word for word in words]))


@lru_cache(maxsize=1)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> UnigramCounter:
    """Built once per Python worker."""
    return UnigramCounter(vocabulary)


def token_count(spark: SparkSession, text: Column, vocabulary: tuple[tuple[str, float], ...]) -> Column:
    """Number of tokens of each whole text under `vocabulary`, a set of (piece, score).

    A space becomes the mark U+2581 and starts a new word; the first word gets the mark too.
    NULL and empty texts have 0 tokens.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    return per_value(lambda: _counter(shared.value).count, "long", pa.int64())(text)


def default_model_file() -> str:
    """The ranked 32k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
