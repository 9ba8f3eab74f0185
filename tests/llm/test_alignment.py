"""Token alignment against a brute-force version that encodes whole texts."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foldscope.llm import alignment

FILES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"

# Texts invented for this test.
TEXTS = [
    None, "", " ", "hello world", "hello world", "hello world", " hello  world ", "a\n\tb  c", "<|endoftext|> and </s> <unk>",
    "naïve café été, Übermäßig!", "日本語のテキスト 한국어", "🙂🙃 emoji‍🙂", "a▁b is changed", "nbsp here   there", "　wide　 space",
    "it's we'll don't 12345 3.14", "x" * 3000, "word " * 500, "tab\t space \t", "\x00 null", "ﬁ ligature é", "end ", "don 't 's",
]


def brute_force(texts, folder):
    a_file = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_file.encode_special_tokens = True
    b_file = SentencePieceProcessor(model_file=os.path.join(folder, FILES[1]))
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(c): c for c in letters} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in letters)}
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_file.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_file.encode(text or "")
        a_bytes = [bytes(table[c] for c in a_file.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_file.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_file.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append(([], [], [], ""))
            continue
        ends = [{sum(map(len, parts[:n + 1])): n for n in range(len(parts))} for parts in (a_bytes, b_bytes)]
        common = sorted(set(ends[0]) & set(ends[1]))
        cuts = [(-1, -1)] + [(ends[0][e], ends[1][e]) for e in common]
        groups = [",".join(map(str, a[i + 1:k + 1])) + "|" + ",".join(map(str, b[j + 1:m + 1])) for (i, j), (k, m) in zip(cuts, cuts[1:])]
        rows.append((a, b, [(a[i], b[j]) for i, j in cuts[1:]], hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for _, _, links, _ in rows for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), sha) for a, b, links, sha in rows]


@pytest.mark.parametrize("row_links, repeats", [(50_000, 1), (7, 3)])
def test_alignment_equals_brute_force(spark, monkeypatch, row_links, repeats):
    monkeypatch.setattr(alignment, "ROW_LINKS", row_links)
    folder = os.environ["TOKENIZER_DIR"]
    texts = TEXTS * repeats
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, copies int").repartition(4)
    rows, pairs = alignment.aligned_tokens(docs, *(os.path.join(folder, f) for f in FILES))
    got = [tuple(r)[1:] for r in rows.orderBy("id").collect()]
    assert got == brute_force(texts, folder)
    assert pairs.filter("best").count() >= pairs.selectExpr("pair & 4294967295 as b").distinct().count() > 0


def test_empty_table_and_repeated_ids(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    assert alignment.aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)[0].count() == 0
    rows = alignment.aligned_tokens(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string"), *files)[0].collect()
    assert sorted((r.id or 0, r.n_a, r.count_sum) for r in rows) == [(0, 0, 0), (1, 2, 4), (1, 2, 4)]
