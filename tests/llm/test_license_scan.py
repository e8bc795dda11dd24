import random
import re

from category_affinity.llm.license_rules import PHRASES, license_rules
from category_affinity.llm.license_scan import license_summary, scan_licenses, scan_text, without_contained
from tests.llm.corpus import documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def places(text):
    """Where each phrase stands, trying every word."""
    have = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    found = []
    for phrase, label in PHRASES.items():
        want = phrase.split()
        found += [(i, label) for i in range(len(have)) if have[i : i + len(want)] == want]
    return len(have), found


def test_phrases_equal_trying_every_word(spark):
    rng = random.Random(6)
    parts = [*PHRASES, "mit", "cc", "by", "gnu", "license", "apache", "version 3", "released under the", "Über", "É"]
    texts = [rng.choice([" ", "\n# ", ", "]).join(rng.choice(parts).title() for _ in range(rng.randrange(30))) for _ in range(200)]
    texts += [None, "", "MIT License " * 20_000, "cc by cc by mit license mit license", "İMIT LICENSE", words(rng, 50)]
    rows = license_summary(scan_licenses(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, found = places(texts[row.doc_id])
        starts = [i for i, _ in found]
        labels = {label for _, label in found}
        assert (row.n_words, row.n_base) == (n_words, len(found))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(",")) | {""}
        assert row.labels == ",".join(sorted(set(row.labels.split(",")))) and 0 <= row.score <= 1
        assert (row.score > 0) == bool(row.labels)


def shown(text):
    return {(label, kind) for label, kind, _, _, _, alone in scan_text(text.encode(), license_rules())[1] if alone}


def test_strongest_find_hides_what_lies_within_it():
    assert shown("This work is licensed under the GNU General Public License, version 3.") == {("gpl-3.0", "notice")}
    assert shown("// SPDX-License-Identifier: Apache-2.0") == {("apache-2.0", "tag")}
    assert shown("See the Apache License, Version 2.0, or the MIT license") == {("apache-2.0", "name"), ("mit", "phrase")}
    assert shown(" * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and\n"
                 " * associated documentation files") == {("mit", "wording")}
    assert shown("Mit Vergnügen under the apple tree, version 2.0") == set()


def test_every_rule_has_words_it_needs_and_finds_its_own_tag():
    rules = license_rules()
    assert len(rules) > 250
    for rule in rules:
        if rule.kind == "tag":
            assert (rule.label, "tag") in shown(f"spdx-license-identifier: {rule.label}")


def test_containment_equals_comparing_all_pairs():
    rng, rules = random.Random(9), license_rules()
    for _ in range(300):
        finds = [(a, a + rng.randrange(6), rng.choice(rules)) for a in (rng.randrange(12) for _ in range(rng.randrange(12)))]
        rank = {i: (-f[2].priority, f[0] - f[1], f[0], i) for i, f in enumerate(finds)}
        hidden = {
            i for i, f in enumerate(finds) for j, g in enumerate(finds) if rank[j] < rank[i] and g[0] <= f[0] and f[1] <= g[1]
        }
        assert without_contained(finds) == set(range(len(finds))) - hidden
