"""Manifest trees and proofs against a tree built by hand."""

from collections import defaultdict
from hashlib import sha256

from sightings.llm import merkle

SCHEMA = "key long, part string, text string, seen string, node string"  # `node` is a column that clashes with ours


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def enc(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def climb(nodes):
    """Root of a list of digests, and the siblings (left, right) of each at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(at):
            run, slot = runs[place // 16], place % 16
            paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        nodes, at = [H(*run) for run in runs], [place // 16 for place in at]
    return nodes[0], paths


def plain(rows):
    """The manifest as (key, leaf, subroot, root, path, folded root, verified), by the definition."""
    groups = defaultdict(list)
    for key, part, text, seen, _ in rows:
        groups[part].append((key is not None, key or 0, H(enc(key), enc(part), enc(text)), H(enc(key), enc(part), enc(seen))))
    order = sorted(groups, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: climb([leaf for _, _, leaf, _ in sorted(groups[p])]) for p in order}
    root, tops = climb([trees[p][0] for p in order])
    for part, top in zip(order, tops):
        for (known, key, leaf, node), path in zip(sorted(groups[part]), trees[part][1]):
            for left, right in path + top:
                node = H(left, node, right)
            yield key if known else None, leaf, trees[part][0], root, path + top, node, node == root


def manifest(spark, rows):
    found = merkle.audited(spark.createDataFrame(rows, SCHEMA), ["key", "part", "text"], "part", "key", {"text": "seen"})
    return [(r.key, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path], r.folded_root, r.verified) for r in found.collect()]


def same(a, b):
    return sorted(a, key=repr) == sorted(b, key=repr)


def test_equals_trees_built_by_hand(spark):
    sizes = {None: 3, "": 1, "b": 16, "ä": 17, "Z": 1, "hot": 700, "z": 257}
    rows = [(i * 7 % 1009, part, f"Text {i}", f"Text {i}", "x") for part, n in sizes.items() for i in range(n)]
    rows += [(5000 + i, f"group {i:03}", "t", "t", None) for i in range(40)]  # more groups than a run holds
    rows += [(9000, "b", None, None, "x"), (9001, "b", "", None, "x"), (9002, "hot", "Ab", "ab", "x")]
    rows += [(9003, "hot", "twice", "twice", "x")] * 2 + [(None, "hot", "no key", "no key", "x")]
    found, want = manifest(spark, rows), list(plain(rows))
    assert same(found, want)
    assert sorted(r[0] for r in found if not r[6]) == [9001, 9002]


def test_small_tables(spark):
    assert manifest(spark, []) == []
    one = [(1, "a", "T", "T", "x")]
    assert manifest(spark, one) == list(plain(one))
    assert manifest(spark, one)[0][4] == []  # a lone leaf is the root
