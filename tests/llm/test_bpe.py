from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from vigil.llm.bpe import BLOCK, Codec, decode_ids, encode_texts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def long_texts():
    rng = random.Random(2)
    return ["".join(rng.choices("acgt", k=3 * BLOCK)), "ab" * BLOCK + " é" + "ü" * BLOCK, " " * (2 * BLOCK) + "x",
            "don't <|endoftext|> " + "".join(rng.choices("thein", k=2 * BLOCK + 7)) + "<|endoftext|>"]


def test_equals_the_tokenizers_library_and_decodes_to_the_text(spark, vocabulary):
    texts = ["", " ", "a", "It's 12 o'clock\n\n  now ", "日本語 🙂 ñ", "x<|endoftext|>y", *long_texts()]
    rows = [*enumerate(texts), (99, None), (0, "")]
    df = spark.createDataFrame([(i, t, "kept", 5) for i, t in rows], "doc_id long, text string, rest string, ids int")
    out = decode_ids(encode_texts(df, vocabulary), vocabulary).collect()
    library = Tokenizer.from_file(vocabulary)
    assert len(out) == len(rows)
    for r in out:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.rest, r.ids) == ("kept", want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_concatenation_of_any_two_parts_is_exact(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        codec = Codec(f.read())
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choices("theinr éß", k=rng.randrange(2, 60))).encode()
        cut = rng.randrange(len(text) + 1)
        parts = codec.encode_piece(text[:cut]), codec.encode_piece(text[cut:])
        assert codec.concatenate(*parts) == codec.encode_piece(text)


def test_empty_table(spark, vocabulary):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(df, vocabulary), vocabulary).collect() == []
