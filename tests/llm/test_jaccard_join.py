import random

from category_affinity.llm.components import connected_components
from category_affinity.llm.jaccard_join import similar_groups
from tests.llm.corpus import documents, words


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(texts):
    """All pairs compared, then groups merged."""
    sets = []
    for text in texts:
        w = lowered(text or "").encode().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                keep, drop = sorted((group[a], group[b]))
                group = [keep if g == drop else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


def edited(rng, text, n):
    w = text.split()
    for _ in range(n):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
    return " ".join(w)


def test_same_groups_as_comparing_all_pairs(spark):
    rng = random.Random(9)
    passage, texts = words(rng, 30), []
    for _ in range(25):  # copies around the threshold, so that groups are chains rather than cliques
        base = words(rng, rng.choice([6, 20, 40, 90]))
        texts += [edited(rng, base, rng.randrange(4)) for _ in range(rng.randrange(9))]
        texts.append(base + " " + words(rng, rng.randrange(1, 25)))
    texts += [passage + " " + words(rng, rng.randrange(14)) for _ in range(60)] + [passage] * 30
    walk = words(rng, 60)
    for _ in range(40):
        walk = edited(rng, walk, 1)
        texts.append(walk)
    texts += [None, "", " \n", "one two", "One  TWO", "one two three", "É a b c d", "é a b c d", "x " * 9000, "x x x x x"]
    rng.shuffle(texts)
    rows = similar_groups(documents(spark, texts).repartition(4)).collect()
    assert sorted(map(tuple, rows)) == expected(texts)


def test_empty_table(spark):
    assert similar_groups(documents(spark, [])).count() == 0


def test_components_of_long_paths_and_hubs(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*path, (5, 5), *[(7, i) for i in range(200, 260)], (260, 259)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 261)]}
    assert connected_components(links.where("a < 0")).count() == 0
