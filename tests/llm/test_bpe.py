"""Tree concatenation gives the ids of the tokenizers library, wherever texts are cut."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldscope.llm import bpe

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
#: Pieces made up for these tests: contractions, runs of spaces and marks, accents apart from their letters, special tokens.
ODD = ["the", "The", " ", "  ", "\n", " \n ", "'s", "'", "'re", "!!", "...", "é", "́", "É", "ß", "Σ", "10", "2024", "<|endoftext|>", "<|", "漢字", "🙂", " ", "\t", "internationalisation", "aaaa", "\0"]


@pytest.fixture(scope="module", params=FILES)
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@settings(max_examples=150, deadline=None)
@given(parts=st.lists(st.one_of(st.sampled_from(ODD), st.text(max_size=6)), max_size=60), leaf=st.integers(8, 60))
@pytest.mark.parametrize("file", FILES)
def test_ids_do_not_depend_on_cuts(file, parts, leaf):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    text = "".join(parts)
    assert bpe.Encoder(tokenizer, leaf).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_text_without_spaces(path):
    tokenizer = Tokenizer.from_file(path)
    text = "".join(random.Random(1).choices("abcdefgh", k=5000)) + "x" * 3000 + "!?" * 900
    assert bpe.Encoder(tokenizer, 100).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_whole_table(spark, path, monkeypatch):
    rng = random.Random(2)
    texts = [None, "", " ", *("".join(rng.choices(ODD, k=rng.randint(1, 400))) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    tokenizer = Tokenizer.from_file(path)
    encoded = bpe.encode_texts(bpe.keyed(docs), path, task_chars=300)
    got = {r.id: r for r in bpe.decode_ids(encoded, path).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(docs.limit(0), path).count() == 0
