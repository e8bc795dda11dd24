import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from category_affinity.llm.token_files import (
    END_ID,
    EliasFano,
    TokenFile,
    WordEncoder,
    read_token_digests,
    write_token_file,
    write_token_files,
)
from tests.llm.corpus import documents, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def model():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def odd_texts(rng):
    """Made-up texts from characters that tokenizers treat specially."""
    letters = "aB's 9é́  \x1c\x85\t\nΣσ!<|endoftext|>İK中😀‍"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(400)] + [
        "a<|endoftext|> b", "<|startoftext|>", "don't stop", "ΟΔΟΣ ΟΔΟΣ.", "", None, "word " * 30_000
    ]


def whole(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def test_word_by_word_equals_encoding_whole_texts(model):
    texts, tokenizer = odd_texts(random.Random(6)), Tokenizer.from_str(model)
    for text, ids in zip(texts, WordEncoder(model).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == whole(tokenizer, text), repr(text)


def test_elias_fano_round_trip_and_size():
    rng = np.random.default_rng(7)
    for n, gap in ((0, 1), (1, 1), (1, 10**12), (5000, 1), (5000, 3000), (9000, 0)):
        values = np.cumsum(rng.integers(0, gap + 1, n))
        back, rest = EliasFano.from_bytes(EliasFano.encode(values).to_bytes() + b"rest")
        assert back.all().tolist() == values.tolist() and rest == b"rest"
        assert all(back[i] == values[i] for i in range(0, n, 97))
    assert len(EliasFano.encode(np.arange(100_000) * 900).to_bytes()) < 100_000 * 12 / 8 + 1000


def test_single_documents_can_be_read(tmp_path):
    path = str(tmp_path / "new" / "one.tokens")
    assert write_token_file(path, [(-5, b"\1\0\2\0"), (-5, b""), (7, b"\3\0")], 2) == (-5, 3, 3)
    file = TokenFile(path)
    assert len(file) == 3
    assert [(i, ids.tolist()) for i, ids in map(file.document, range(3))] == [(-5, [1, 2]), (-5, []), (7, [3])]


def test_files_read_back_in_order(spark, tmp_path, model):
    rng = random.Random(8)
    texts = [words(rng, rng.randrange(30)) for _ in range(300)] + odd_texts(rng)
    rows = read_token_digests(write_token_files(documents(spark, texts).repartition(5), str(tmp_path), model)).collect()
    tokenizer, start = Tokenizer.from_str(model), 0
    for row, (doc_id, text) in zip(sorted(rows), enumerate(texts), strict=True):
        ids = whole(tokenizer, text)
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_token_digests(write_token_files(documents(spark, []), str(tmp_path / "none"), model)).count() == 0
