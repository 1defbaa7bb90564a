"""SimHash fingerprints and groups against plain computations."""

import numpy as np
import pytest
import xxhash

from sightings.llm import components, simhash


def plain_fingerprint(text, k=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {9: " ", 10: " ", 11: " ", 12: " ", 13: " "}
    )
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    """The lowest position each value reaches by steps within the radius."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}É" for i in range(500)]
    base = [" ".join(rng.choice(vocabulary, 400)) for _ in range(12)]
    texts = [None, "", " \n\t", "One", "one two", "a\xa0b C", *base]
    for text in base[:6]:
        words = text.split()
        for at in rng.integers(0, 400, 12):
            copy = [*words]
            copy[at] = "changed"
            texts.append("\n".join(copy))
    texts += [base[0].upper().replace("É", "É"), base[1]] + [base[2]] * 50
    rows = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string"
    ).repartition(5)
    found = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(prints, 4)


def test_tile_links_connect_what_the_radius_connects():
    rng = np.random.default_rng(4)
    seeds = rng.integers(0, 2**63, 30).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 63, 600).astype(np.uint64)
    values = np.unique(np.concatenate([seeds, seeds[rng.integers(0, 30, 600)] ^ flips]))
    left, right = simhash.links_between(values, values, 1, True)
    assert len(left) < len(values)
    roots = components.forest(np.arange(len(values)), np.searchsorted(values, left), np.searchsorted(values, right))
    assert roots.tolist() == plain_groups(values.tolist(), 1)


@pytest.mark.parametrize("radius, tile_rows", [(0, 100), (1, 7), (4, 10_000), (4, 3)])
def test_pairs_connect_what_the_radius_connects(spark, radius, tile_rows):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**63, 30).astype(np.uint64)
    for _ in range(3):  # copies of copies, each up to `radius` bits away, so groups are wider than the radius
        flips = np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (60, radius + 1)).astype(np.uint64), axis=1)
        values = np.unique(np.concatenate([values, values[rng.integers(0, len(values), 60)] ^ flips]))
    values = [0, 2**64 - 1, *values.tolist()]
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.near_pairs(frame, radius, tile_rows).collect()
    place = {v: i for i, v in enumerate(signed)}
    left, right = (np.array([place[x] for x in side], int) for side in ([r.u for r in links], [r.v for r in links]))
    assert components.forest(np.arange(len(values)), left, right).tolist() == plain_groups(values, radius)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 90)] + [(500, i) for i in range(200, 400)] + [(7, 7), (-5, 90), (-5, 90)]
    found = components.connected(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r.node: r.root for r in found} == {i: -5 for i in [-5, *range(91)]} | {i: 200 for i in [500, *range(200, 400)]}
    assert len(found) == len({r.node for r in found})


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
