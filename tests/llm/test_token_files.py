"""Ids survive the range coder and the files that hold it."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldscope.llm import range_coder, token_files


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=50), st.integers(1, 60), st.integers(0, 300))
def test_any_ids_round_trip(few, times, noise):
    ids = np.array(few * times + random.Random(noise).choices(range(50_000), k=noise), "<u4")
    (known, shares), blocks = range_coder.encode(ids)
    assert range_coder.decode(known, shares, blocks).tolist() == ids.tolist()


def test_blocks_are_independent_and_checked():
    rng = np.random.default_rng(7)
    ids = (rng.zipf(1.3, 30_000) % 50_000).astype("<u4")
    (known, shares), blocks = range_coder.encode(ids)
    assert range_coder.decode(known, shares, blocks[3:5]).tolist() == ids[3 * 4096:5 * 4096].tolist()
    assert sum(len(code) for _, _, code in blocks) < 2 * len(ids)
    size, checksum, code = blocks[2]
    with pytest.raises(ValueError):
        range_coder.decode(known, shares, [(size, checksum, code[:40] + bytes(8) + code[48:])])


def test_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(8)
    texts = [None, "", *(" ".join(rng.choices(["token", "Ids", "é", "12"], k=rng.randint(1, 200))) for _ in range(80))]
    rows = [(3 * i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string, start int").repartition(4)
    got = sorted(token_files.read_tokens(token_files.write_tokens(docs, path, 0, group_ids=2000)).collect(), key=lambda r: r.id)
    tokenizer, start = Tokenizer.from_file(path), 0
    for (i, text, _), row in zip(rows, got, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row.id, row.start, zlib.crc32(row.ids)) == (i, start, zlib.crc32(ids))
        start += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), path, 0)).count() == 0
