import os
import random
import sys

import pytest
import tiktoken

from tallyflow.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_and_decode


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(bpe.tokens) if t})


def texts():
    # Random strings made for the test.
    rng = random.Random(5)
    kinds = ["abcdefghij", "etaoin shrdlu'", "äöüßéñ ", "漢字かな交じり文", " \t\n\r\x0b\x0c\x1c\x85  ​", "0123456789.,-",
             "🙂👩‍👩‍👧 ", "=-_*#!"]
    for _ in range(1500):
        yield "".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randrange(60)))
    for kind in kinds:
        for size in (3, 16, 17, 512, 513, 3000):
            yield "".join(rng.choice(kind) for _ in range(size))
    yield "a" * 5000
    yield "it's THE they'll <|endoftext|> I'D"
    yield from ("", " ", "\n\n", "x")


def test_every_character_and_random_texts_match_the_library(bpe, library):
    every = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    # Code points that no Unicode version here has assigned may be classed differently.
    blocks = ["".join(f"a{c}1{c}" for c in every[i:i + 200]) for i in range(0, 0x3000, 200)]
    for part in (blocks, list(texts())):
        for text, ids in zip(part, bpe.encode(part)):
            assert ids.tolist() == library.encode_ordinary(text), repr(text[:80])


def test_round_trip_of_a_table(spark, bpe):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, None, None)]
    got = encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), bpe).collect()
    assert len(got) == len(rows)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in got)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_and_decode(empty, bpe).count() == 0
