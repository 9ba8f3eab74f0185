"""Counts behind the quality rules, against a brute-force version."""

import random
import re

import regex
from pyspark.sql import functions as F

from foldscope.llm import quality

SPACE = re.compile("[\x20\x09-\x0d]+")


def counts(text):
    text = text or ""
    words = [w for w in SPACE.split(text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if SPACE.sub("", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one two three four five", "a b c d e " * 2, "x " * 30, "é🙂 # <b>\n\n#\n#\r\n#\v"]
    for _ in range(80):
        words = rng.choices(["one", "two", " ", "ÉTÉ", "a|b", "$5"], k=rng.randint(1, 40))
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t ", "\n\n"]) for w in words))
    return texts


def test_counts_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in quality.judged(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.id]), repr(texts[r.id])
        assert not r.kept or r.n_words >= 10


def test_clean_prose_is_kept_and_junk_is_not(spark):
    rng = random.Random(6)
    prose = " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(200)).capitalize() + "."
    junk = [prose.upper(), prose.replace(" ", "!! "), prose.replace(" ", "%%% "), "spam and eggs " * 50, "short text", None]
    docs = spark.createDataFrame(list(enumerate([prose, prose, *junk])), "doc_id long, text string")
    assert sorted(r.id for r in quality.judged(docs).filter("kept").collect()) == [0, 1]
    assert quality.judged(docs.limit(0)).count() == 0


def plainly_kept(text):
    found, text = counts(text), text or ""
    n, chars = found[0], found[1]
    return not (
        n < 10
        or 100 * found[4] > 20 * n
        or 10 * found[2] > n
        or 3 * found[3] > len(text.split("\n"))
        or not 2 * n <= chars <= 20 * n
        or 2 * len(regex.findall(r"\p{Lu}", text)) > chars
        or 2 * sum(c in "!?" for c in text) > n
        or 2 * len(regex.findall(r"[\p{L}\p{M}]", text)) < chars
    )


def test_a_text_is_kept_if_no_rule_rejects_it(spark):
    rng = random.Random(8)
    words = ["Ähre", "STOP", "no!!", "42", "a", "river", "stone", "lantern", "w" * 30, "x#y", "\n", "éclair"]
    texts = made_up_texts() + [" ".join(rng.choices(words, rng.choices([1, 5], k=1) * 5 + [20] * 7, k=rng.randint(5, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.kept for r in quality.judged(docs).collect()}
    expected = {i: plainly_kept(text) for i, text in enumerate(texts)}
    assert got == expected and len(set(expected.values())) == 2


def test_order_goes_by_rejections_for_their_cost(spark):
    rows = spark.range(4000)
    never, half, always = F.col("id") < 0, F.col("id") < 2000, F.col("id") >= 0
    one, ten = F.lit(1), F.lit(10)
    rule = quality.Rule
    assert quality.cascade(rows, {"never": rule(never, one), "always": rule(always, one)}) == ["always", "never"]
    assert quality.cascade(rows, {"dear": rule(always, ten), "cheap": rule(half, one), "idle": rule(never, one)}) == ["cheap", "dear", "idle"]
    assert quality.cascade(rows.limit(0), {"b": rule(always, ten), "a": rule(never, one)}) == ["a", "b"]
