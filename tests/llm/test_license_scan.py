"""Licenses in documents that the test builds."""

import random

import pytest

from sightings.llm import license_scan
from sightings.llm.license_templates import TEMPLATES


def test_finds_texts_and_notices(spark):
    mit = TEMPLATES[0][2]
    edited = mit.replace("free of charge", "at no cost").replace("the Software", "the Program", 2)
    texts = [
        "Some words é. Released under the MIT License. More words.",
        f"Copyright someone\n{edited}\nint main",
        "x " * 50_000 + "Licensed under CC BY-NC 4.0.",
        "the license of the bridge was released under a tree",
        None,
        "",
        "Licensed under the Apache License, Version 2.0. Licensed under the Apache License, Version 2.0.",
    ]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = license_scan.license_matches(rows).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license, r.form) for r in found] == [
        (0, "MIT", "notice"),
        (1, "MIT", "text"),
        (2, "CC-BY-NC-4.0", "notice"),
        (6, "Apache-2.0", "notice"),
        (6, "Apache-2.0", "notice"),
    ]
    assert texts[0][found[0].start : found[0].end] == "Released under the MIT License"
    assert 0.9 < found[1].coverage < 1


def test_alignment_skips_changed_words():
    assert license_scan.align([1, 2, 3, 4, 5], [9, 1, 2, 8, 4, 5, 9], 1) == (4, 1, 5)
    assert license_scan.align([1, 2, 3], [7, 8], 0) == (0, -1, -1)


def test_versions_and_variants_are_told_apart():
    index = license_scan.LicenseIndex()
    for license, form, text, _ in TEMPLATES:
        found = index.licenses(f"Some file. {text} And code.".encode())
        assert [(x["license"], x["form"], x["coverage"]) for x in found] == [(license, form, 1.0)], text
    for text in (
        "This work is licensed under the GNU General Public License, version 1.",
        "Released under the BSD License.",
        "Licensed under CC BY-NC-XY 4.0.",
    ):
        assert index.licenses(text.encode()) == []


@pytest.mark.parametrize("template", [t for t in TEMPLATES if t[1] == "text"], ids=lambda t: t[0])
def test_changed_words_lower_the_coverage_by_their_share(template):
    """Words of a license text are changed anywhere but in the phrases that tell it from others."""
    license, _, text, phrases = template
    rng = random.Random(license)
    index = license_scan.LicenseIndex()
    words = license_scan.fold(text.encode()).decode().split()
    fixed = {0, 1, 2, len(words) - 3, len(words) - 2, len(words) - 1}
    for phrase in phrases:
        wanted = license_scan.fold(phrase.encode()).decode().split()
        for at in range(len(words)):
            if words[at : at + len(wanted)] == wanted:
                fixed |= set(range(at, at + len(wanted)))
    free = [i for i in range(len(words)) if i not in fixed]
    for changes in (1, len(words) // 20, len(words) // 10):
        changed = [*words]
        for at in rng.sample(free, changes):
            changed[at] = f"changed{at}"
        before = " ".join(f"é{i}" for i in range(rng.randrange(200)))
        whole = " ".join(changed)
        (found,) = index.licenses(f"{before} {whole} after it".encode())
        assert (found["license"], found["start"], found["end"]) == (license, len(before) + 1, len(before) + 1 + len(whole))
        assert found["coverage"] == (len(words) - changes) / len(words)
