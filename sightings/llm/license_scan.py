"""License texts and notices inside documents.

Templates are fingerprinted by winnowing: of every few neighbouring runs of words, the one with
the lowest key is kept. An inverted index leads from these fingerprints to template positions. A
document that shares one is aligned with the template around that position, in a band, which
allows for changed, missing and added words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings.llm.arrow import per_value
from sightings.llm.license_templates import TEMPLATES
from sightings.llm.words import KeySet, fold, gram_keys
from sightings.session import ship_package

GRAM_WORDS = 3
WINNOW = 3
BAND = 8
COVERAGE = 0.8

_FOUND = "array<struct<license:string,form:string,coverage:double,start:int,end:int>>"
_FOUND_ARROW = pa.list_(
    pa.struct(
        [("license", pa.string()), ("form", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]
    )
)


def winnow(keys: np.ndarray, window: int = WINNOW) -> set[int]:
    """Positions of the lowest key, the last of equals, in every `window` neighbouring keys."""
    if len(keys) <= window:
        return {len(keys) - 1 - int(np.argmin(keys[::-1]))} if len(keys) else set()
    return {i + window - 1 - int(np.argmin(keys[i : i + window][::-1])) for i in range(len(keys) - window + 1)}


def align(template: list[int], words: list[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """The best local alignment within `band` of the diagonal word = template position + shift.

    A match scores 2, a changed, missing or added word -1. Returns the number of matched words
    and the first and last matched position in `words`.
    """
    nothing = (0, 0, -1, -1)
    best, above = nothing, {}
    for i, wanted in enumerate(template):
        row = {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            score, matched, first, last = above.get(j - 1, nothing)
            if words[j] == wanted:
                cell = score + 2, matched + 1, first if matched else j, j
            else:
                cell = max(
                    (x[0] - 1, *x[1:]) for x in ((score, matched, first, last), above.get(j, nothing), row.get(j - 1, nothing))
                )
                if cell[0] <= 0:
                    cell = nothing
            row[j] = cell
            best = max(best, cell, key=lambda x: x[:2])
        above = row
    return best[1:]


class LicenseIndex:
    def __init__(self, templates=TEMPLATES, coverage: float = COVERAGE):
        self.templates, self.coverage = templates, coverage
        self.numbers: dict[bytes, int] = {}
        self.words: list[list[int]] = []
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.required: list[list[str]] = []
        for t, (_, _, text, phrases) in enumerate(templates):
            ids = self._ids(text)
            self.words.append(ids)
            self.required.append([self._joined(self._ids(phrase)) for phrase in phrases])
            keys = gram_keys(np.array(ids), GRAM_WORDS)
            for at in winnow(keys):
                self.index[int(keys[at])].append((t, at))
        self.known = KeySet(np.array(list(self.index), np.uint64))

    def _ids(self, text: str) -> list[int]:
        return [self.numbers.setdefault(w, len(self.numbers) + 1) for w in fold(text.encode()).split()]

    @staticmethod
    def _joined(ids: list[int]) -> str:
        return f" {' '.join(map(str, ids))} "

    def _has_required(self, t: int, words: list[int]) -> bool:
        """Whether a match has all phrases that tell its template from similar licenses."""
        text = self._joined(words)
        return all(phrase in text for phrase in self.required[t])

    def licenses(self, raw: bytes | None) -> list[dict]:
        """All licenses in a text, by position; of overlapping ones, the longest match."""
        folded = fold(raw or b"")
        words = folded.split()
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        keys = gram_keys(ids, GRAM_WORDS)
        hits = self.known.positions(keys)
        if not len(hits):
            return []
        found, tried = [], set()
        left = defaultdict(ids.tolist)  # by template: the words that none of its matches has used
        for at in hits.tolist():
            for t, begin in self.index[int(keys[at])]:
                if (t, at - begin) in tried or not left[t][at]:
                    continue
                tried.add((t, at - begin))
                matched, first, last = align(self.words[t], left[t], at - begin)
                if matched >= self.coverage * len(self.words[t]) and self._has_required(t, left[t][first : last + 1]):
                    found.append((matched, matched / len(self.words[t]), first, last, t))
                    left[t][first : last + 1] = [0] * (last + 1 - first)
        spans = [m.span() for m in re.finditer(rb"\S+", folded)] if found else []
        kept: list[tuple] = []
        for match in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[4])):
            if all(match[3] < other[2] or other[3] < match[2] for other in kept):
                kept.append(match)
        return [self._row(match, spans, raw) for match in sorted(kept, key=lambda x: x[2])]

    def _row(self, match: tuple, spans: list[tuple[int, int]], raw: bytes) -> dict:
        _, coverage, first, last, t = match
        points = lambda end: len(raw[:end].decode("utf-8", "replace"))
        name, form, *_ = self.templates[t]
        return {
            "license": name,
            "form": form,
            "coverage": coverage,
            "start": points(spans[first][0]),
            "end": points(spans[last][1]),
        }


@lru_cache(maxsize=1)
def _index(templates: tuple, coverage: float) -> LicenseIndex:
    """Built once per Python worker."""
    return LicenseIndex(templates, coverage)


def licenses(spark: SparkSession, text: Column, templates=TEMPLATES, coverage: float = COVERAGE) -> Column:
    """Array of the licenses in each whole text: license, form, coverage, start and end.

    Coverage is the share of the template's words that match in order; positions are code
    points with `end` exclusive. NULL and empty texts have none.
    """
    ship_package(spark)
    return per_value(lambda: _index(templates, coverage).licenses, _FOUND, _FOUND_ARROW)(text.cast("binary"))


def license_matches(documents: DataFrame) -> DataFrame:
    """One row per license found: doc_id, license, form, coverage, start, end."""
    found = F.explode(licenses(documents.sparkSession, F.col("text"))).alias("found")
    return documents.select("doc_id", found).select("doc_id", "found.*")
