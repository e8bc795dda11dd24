import random
import re

from category_affinity.llm.decontamination import benchmark_phrases, contamination, find_phrases, positional_index
from tests.llm.corpus import documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(texts, items, window):
    """Every phrase tried at every place."""
    out = {}
    for doc, text in enumerate(texts):
        have, hit, found = split(text), set(), set()
        for item, body in items:
            want = split(body)
            for i in range(max(len(want) - window, 0) + 1) if want else ():
                phrase = want[i : i + window]
                for at in range(len(have) - len(phrase) + 1):
                    if have[at : at + len(phrase)] == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        found.add(str(item))
        out[doc] = (len(have), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(have))
    return out


def check(spark, texts, items, window):
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(documents(spark, texts), table, window).collect()
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows}
    assert len(rows) == len(texts) and found == expected(texts, items, window)


def test_same_hits_as_trying_every_place(spark):
    rng = random.Random(3)
    items = [(i, words(rng, n, 12)) for i, n in enumerate([9, 12, 3, 1, 20])] + [(10, "É À-la Carte"), (11, None), (12, "!")]
    texts = [words(rng, rng.randrange(0, 60), 14).upper() for _ in range(60)] + [
        None, "", "é à la carte", "É, À (LA) carte!", "x " * 3000 + items[0][1] + " y", items[1][1], items[1][1]
    ]
    check(spark, texts, items, 4)
    check(spark, texts, [i for i in items if i[0] in (0, 1, 4)], 9)


def test_empty_tables(spark):
    check(spark, ["some text"], [], 13)
    check(spark, [], [(1, "some text")], 13)


def test_proximity_matches_allow_words_out_of_place(spark):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = documents(spark, ["red green blue", "red x green blue", "red x x x green blue"])
    phrases = benchmark_phrases(items)
    _, postings = positional_index(docs, phrases, shortest_run=1)
    assert {r.doc_id for r in find_phrases(postings, phrases, slack=1).collect()} == {0, 1}
    assert {r.doc_id for r in find_phrases(postings, phrases).collect()} == {0}
