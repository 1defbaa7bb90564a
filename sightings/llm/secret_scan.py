"""Secrets in whole texts, found with Spark's own functions.

Three patterns find assigned credentials, access keys and long hex strings. A fourth kind covers
secrets without a telling shape: token-like strings in which some window of characters is close
to random. The window slides over the string; its Shannon entropy follows from character counts,
of which each step changes two.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"(?<![0-9a-f])[0-9a-f]{24,}"

#: Candidates for the entropy test: token-like strings with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
#: Per character class: the strings it covers, its characters, and the bits that count as random.
CLASSES = (
    (r"^[0-9a-fA-F]+$", "0123456789ABCDEF", 3.0),
    (r"^(?:[0-9a-z]+|[0-9A-Z]+)$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 3.6),
    (r"", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-", 3.8),
)
#: Words written together, each in lower case, capitalised or in capitals; My and In have a vowel.
_WORDS = r"(?:[A-Z]?[a-z]{2,}+|[A-Z][aeiouy]|[AEIOU][a-z]|[A-Z]{2,}+)++"
#: A part of a name or path: words or a letter, then a number; a time; or the like of 10px and i18n.
_PART = (
    rf"(?![^/_-]{{16}})(?:(?:[A-Za-z]?|{_WORDS})[0-9]{{0,8}}|[0-9]{{8}}T[0-9]{{6}}Z?|[0-9]{{1,4}}[a-z]{{1,2}}|[a-z][0-9]{{1,2}}[a-z])"
)
#: Random-looking strings that are no secrets: placeholders, identifiers, names and paths.
ALLOWED = (
    r"(?i:example|sample|dummy|placeholder|changeme|your[_-]|xxxx|012345|123456|abcdef)"
    r"|^(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
    rf"|^{_WORDS}[0-9]{{1,8}}$"
    rf"|^(?:{_PART}[/_-])++{_PART}$"
)

_SPAN = "struct<start:int,kind:int,end:int>"
_SPANS = f"array<{_SPAN}>"
#: Matches folded at a time. Appending copies the array, so one fold over all would take time in their square.
BLOCK = 128


def _none() -> Column:
    return F.array().cast(_SPANS)


def _once(value: Column, use) -> Column:
    """What `use` makes of a value that is computed once, however often `use` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), lambda i: i <= F.size(items))
    return F.transform(starts, lambda i: F.slice(items, i, BLOCK))


def _fold_blocks(items: Column, element: str, fold, finish) -> Column:
    """`finish` of the position reached and of all that was collected on the way through an array.

    `fold` takes a position and a block of items and returns the next position `at` and an array `out`, whose
    elements have the type `element`.
    """

    def step(state: Column, block: Column) -> Column:
        return _once(fold(state["at"], block), lambda r: F.struct(r["at"].alias("at"), F.array_append(state["out"], r["out"]).alias("out")))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{element}>>").alias("out"))
    return F.aggregate(_blocks(items), begin, step, lambda state: finish(state["at"], F.flatten(state["out"])))


def _matches(text: Column, pattern: str, kind: int, keep=None, group: int = 0) -> Column:
    """Spans of a pattern's matches in code points, end exclusive.

    Matches and the text between them alternate, so their lengths add up to positions. `keep`
    tests the text of one group of each match; a match it refuses still uses up its text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pairs = F.zip_with(
        F.zip_with(
            F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
            found,
            lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("length")),
        ),
        tested,
        lambda lengths, value: F.struct(lengths.alias("n"), value.alias("value")),
    )

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["n"]["gap"]
        end = start + match["n"]["length"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        more = F.array_append(state["out"], span)
        if keep is not None:
            more = F.when(keep(match["value"]), more).otherwise(state["out"])
        return F.struct(end.alias("at"), more.alias("out"))

    fold = lambda at, block: F.aggregate(block, F.struct(at.alias("at"), _none().alias("out")), step)
    spans = _once(pairs, lambda found: _fold_blocks(found, _SPAN, fold, lambda at, out: out))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(_none())


def highest_entropy(string: Column, characters: str) -> Column:
    """The largest Shannon entropy, in bits, of any window of a string; 0 if it is shorter.

    The state has each character's count in the window and the sum of n log2 n over the counts.
    A step counts the entering character up and the leaving one down, and corrects the sum by
    what these two contribute.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    # Each character's number, from 1; before the string begins there is number 0.
    entering = F.transform(F.regexp_extract_all(string, F.lit("(?s)."), F.lit(0)), lambda c: F.instr(F.lit(characters), c))
    leaving = F.concat(F.array_repeat(F.lit(0), WINDOW), entering)
    steps = F.filter(
        F.zip_with(entering, leaving, lambda x, y: F.struct(x.alias("enters"), y.alias("leaves"))),
        lambda x: x["enters"].isNotNull(),
    )

    def changed(state: Column, number: Column, by: int) -> Column:
        """The counts and the sum after a character enters (by 1) or leaves (by -1)."""
        count = F.get(state["counts"], number - 1)
        counts = F.transform(state["counts"], lambda n, i: F.when(i == number - 1, n + by).otherwise(n))
        total = state["sum"] + F.get(terms, count + by) - F.get(terms, count)
        return F.when(number == 0, F.struct(state["counts"].alias("counts"), state["sum"].alias("sum"))).otherwise(
            F.struct(counts.alias("counts"), total.alias("sum"))
        )

    def step(state: Column, x: Column) -> Column:
        # One-element arrays name the results in between, so that each is computed once.
        entered = F.transform(F.array(changed(state["now"], x["enters"], 1)), lambda s: changed(s, x["leaves"], -1))
        following = lambda now: F.struct(
            (state["length"] + 1).alias("length"),
            F.when(state["length"] + 1 >= WINDOW, F.greatest(state["best"], math.log2(WINDOW) - now["sum"] / WINDOW))
            .otherwise(state["best"])
            .alias("best"),
            now.alias("now"),
        )
        return F.get(F.transform(entered, following), F.lit(0))

    nothing = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("sum"))
    begin = F.struct(F.lit(0).alias("length"), F.lit(0.0).alias("best"), nothing.alias("now"))
    return F.aggregate(steps, begin, step, lambda state: state["best"])


def looks_random(string: Column) -> Column:
    """Whether a candidate has a random window for its character class and isn't allowed."""
    test = F.lit(False)
    for pattern, characters, bits in reversed(CLASSES):
        # Hex and single-case strings are compared without regard to case.
        same = string if len(characters) > 36 else F.upper(string)
        random = highest_entropy(same, characters) >= bits
        test = F.when(F.regexp_like(string, F.lit(pattern)), random).otherwise(test)
    return ~F.regexp_like(string, F.lit(ALLOWED)) & test


def secret_spans(text: Column) -> Column:
    """All spans of secrets in a text: array of (start, kind, end), sorted.

    Positions are code points with `end` exclusive; `kind` is an index into KINDS. Spans of
    different kinds may overlap, but one found by entropy alone never overlaps another. NULL
    and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    base = F.concat(
        _matches(text, ASSIGNED, 0, lambda value: F.char_length(value) >= ASSIGNED_LENGTH, group=1),
        _matches(text, ACCESS_KEY, 1),
        _matches(text, HEX_STRING, 2),
    )
    found = F.struct(F.sort_array(base).alias("base"), _matches(text, CANDIDATE, 3, looks_random).alias("random"))
    return _once(found, lambda f: F.sort_array(F.concat(f["base"], _apart(f["random"], f["base"]))))


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, which are sorted; blocks of others out of reach are passed over."""
    meets = lambda x: lambda o: (o["start"] < x["end"]) & (x["start"] < o["end"])
    reach = lambda block: F.struct(
        block[0]["start"].alias("start"), F.array_max(F.transform(block, lambda o: o["end"])).alias("end"), block.alias("spans")
    )
    free = lambda blocks: F.filter(spans, lambda x: ~F.exists(blocks, lambda b: meets(x)(b) & F.exists(b["spans"], meets(x))))
    return _once(F.transform(_blocks(others), reach), free)


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ","
    )


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by `mask`; overlapping spans get one mask. `spans` are sorted."""

    def fold(at: Column, block: Column) -> Column:
        """The text between the spans of a block, cut from the stretch that the block covers."""

        def gaps(stretch: Column) -> Column:
            def step(state: Column, span: Column) -> Column:
                gap = F.substring(stretch, state["at"] - at + 1, span["start"] - state["at"])
                return F.struct(
                    F.greatest(state["at"], span["end"]).alias("at"),
                    F.when(span["start"] >= state["at"], F.array_append(state["out"], gap)).otherwise(state["out"]).alias("out"),
                )

            return F.aggregate(block, F.struct(at.alias("at"), F.array().cast("array<string>").alias("out")), step)

        end = F.array_max(F.transform(block, lambda span: span["end"]))
        return _once(F.substring(text, at + 1, end - at), gaps)

    rest = lambda at: F.array(F.substring(text, at + 1, F.char_length(text)))
    masked = _fold_blocks(spans, "string", fold, lambda at, out: F.array_join(F.concat(out, rest(at)), mask))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
