import random

import numpy as np

from category_affinity.llm.repeats import remove_repeats, repeat_groups
from tests.llm.corpus import documents, with_clashing_names, words


def expected(texts):
    """Every string of 100 bytes looked up among all earlier ones."""
    seen, out = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            piece = data[i : i + 100]
            if piece in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), runs, kept))
    return out


def test_same_bytes_removed_as_looking_up_every_string(spark):
    rng = random.Random(13)
    passages = [words(rng, n) for n in (14, 18, 25, 60)] + ["é" * 70, "ab" * 90]
    texts = [
        " ".join(rng.choice([*passages, words(rng, rng.randrange(1, 40))]) for _ in range(rng.randrange(6))) for _ in range(150)
    ]
    for _ in range(40):  # near copies
        w = texts[rng.randrange(150)].split() or ["x"]
        w[rng.randrange(len(w))] = "edit"
        texts.append(" ".join(w))
    texts += [passages[3]] * 20 + [passages[3][:99], passages[3][:100], passages[3][1:101], None, "", "z" * 3000, "z" * 120]
    found = remove_repeats(documents(spark, texts).repartition(3)).collect()
    assert sorted((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in found) == expected(texts)


def test_repeat_groups_are_maximal_and_complete():
    data = np.array([*b"xabcdy", 300, *b"zabcdw", 301, *b"qabcr", 302])
    found = {(n, tuple(sorted(p.tolist()))) for n, p in repeat_groups(data, least=3)}
    assert found == {(4, (1, 8)), (3, (1, 8, 15))}


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_columns_of_any_name_are_ignored(spark):
    rows = remove_repeats(with_clashing_names(documents(spark, ["x" * 50 + "y" * 70] * 2))).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in rows) == [(0, 120), (1, 0)]
