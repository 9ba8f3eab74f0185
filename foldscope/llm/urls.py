"""URL filtering: host and path rules, and a classifier of the words that host names are made of.

Host names run words together. A unigram model, counted over page texts, splits each part of a
host or path into its likeliest words (Viterbi), and a multinomial naive Bayes model scores them.
It learns from what the pages say: pages whose text has a seed word of unwanted sites stand for
unwanted ones, all other pages with a text for wanted ones. A URL is then judged by its own words,
whether or not a seed word is among them.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.llm.frames import join_small, numbered, saved

#: Words that pages of gambling, adult, drug and advertising sites use.
SEEDS = frozenset(
    "adult ads adserver bet bets betting bingo casino clickbait escort gambling jackpot lottery pills poker porn "
    "roulette sex slots spam tracker viagra warez xxx".split()
)
#: Frequent words of host names and paths that running text may lack.
COMMON = frozenset(
    "article best blog buy cheap cloud deal download feed forum free game help home index live loan login mail mobile "
    "music net news online page photo play price product sale search shop site store track video web win wiki".split()
)
#: Each word of a URL counts as if it had been seen this many times more, in either class as often as any word.
SMOOTHING = 10


def host_and_path(url) -> tuple:
    """Host in lower case (A-Z) and path of a URL; both empty for null and without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)^[^?#]*", 0)
    host = F.regexp_extract(rest, "(?s)^[^/]*", 0)
    path = F.regexp_extract(rest, "(?s)^[^/]*(.*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def ruled(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``key, rule, verdict`` of the longest fitting rule, for the rows of ``key, host, path`` that one fits.

    ``rules`` holds ``rule`` (a host with its path) and ``verdict``. A rule fits its host and all
    hosts below it if the path begins with its own.
    """
    rules = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("site"), F.expr("substring(rule, instr(rule, '/'))").alias("start"))
    labels = F.size(F.split("host", r"\."))
    sites = F.explode(F.transform(F.sequence(F.lit(1), labels), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)))
    found = join_small(pages.select("key", "path", sites.alias("site")), rules, "site", "inner", row_bytes=200).filter("startswith(path, start)")
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best")
    return found.groupBy("key").agg(best).select("key", "best.rule", "best.verdict")


class Segmenter:
    """Splits run-together words by the frequencies of single words.

    ``counts`` needs only the words that occur in the names to split. ``total`` and ``longest``
    then tell the sum of all counts and the length of the longest word.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None, longest: int | None = None):
        total = total or sum(counts.values()) or 1
        self.cost = {word: -math.log(n / total) for word, n in counts.items()}
        self.unknown = math.log(total) + 2.0
        self.longest = longest or max(map(len, counts), default=1)

    def split(self, name: str) -> tuple[str, ...]:
        """The likeliest words of a name; letters that fit no word stay together, each at a cost."""
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            # A stretch without known words costs more the longer it is.
            choices = [(best[start] + self.cost.get(name[start:end], self.unknown + 3.0 * (end - start)), start) for start in range(max(0, end - self.longest), end)]
            cost, start = min(choices)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        return tuple(reversed(words))


def plain_text(html):
    """The text of a page in lower case, without its markup."""
    return F.regexp_replace(F.lower(html), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each lower-case word of 2 to 20 letters occurs in ``text``."""
    words = texts.select(F.explode(F.split(plain_text("text"), "[^a-z]+")).alias("word")).filter("length(word) between 2 and 20")
    return words.groupBy("word").agg(F.count("*").alias("n"))


def _names(urls: DataFrame) -> DataFrame:
    """``key, part, name``: the runs of letters in each URL's host and path, without the top-level domain.

    URLs without any have one row with a null name.
    """
    site = F.coalesce(F.nullif(F.regexp_extract("host", r"(?s)^(.*)\.", 1), F.lit("")), "host")
    found = [
        F.transform(F.regexp_extract_all(text, F.lit("[a-z]+"), F.lit(0)), lambda name, part=part: F.struct(F.lit(part).alias("part"), name.alias("name")))
        for part, text in (("host:", site), ("path:", F.lower("path")))
    ]
    return urls.select("key", F.explode_outer(F.concat(*found)).alias("at")).select("key", "at.part", "at.name")


def split_names(names: DataFrame, counts: DataFrame, seeds: frozenset[str] = SEEDS) -> DataFrame:
    """``name, words`` of each distinct ``name``, split by the ``word, n`` rows of ``counts``.

    Each name meets the counts of just the words that it contains.
    """
    spark = names.sparkSession
    counts = saved(counts, "word-counts")
    least = max(1, (counts.agg(F.sum("n")).first()[0] or 0) // 10_000)
    added = spark.createDataFrame([(word, least) for word in sorted(seeds | COMMON)], "word string, n long")
    counts = saved(counts.unionByName(added.join(counts, "word", "left_anti")), "known-words")
    total, longest = counts.agg(F.sum("n"), F.max(F.length("word"))).first()

    size = F.length("name")
    inside = F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.transform(F.sequence(F.lit(2), F.least(F.lit(longest), size - i + 1)), lambda n: F.col("name").substr(i, n)))
    parts = names.filter(size > 1).select("name", F.explode(F.array_distinct(F.flatten(inside))).alias("word"))
    known = join_small(parts, counts, "word", "inner", row_bytes=100).groupBy("name").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("n"))

    def split(frames):
        for frame in frames:
            rows = zip(frame["name"], frame["known"], frame["n"])
            words = [Segmenter({} if known is None else dict(zip(known, n)), total, longest).split(name) for name, known, n in rows]
            yield pd.DataFrame({"name": frame["name"], "words": words})

    return names.join(known, "name", "left").mapInPandas(split, "name string, words array<string>")


def classify(pages: DataFrame, counts: DataFrame, seeds: frozenset[str] = SEEDS) -> DataFrame:
    """``key, unwanted``: the probability that each ``key, host, path, bad`` belongs to an unwanted site.

    ``bad`` tells what the page's text speaks for; rows where it is null are judged but not learnt
    from. ``counts`` holds ``word, n`` as :func:`word_counts` returns them. Every word of a URL counts.
    """
    names = _names(pages)
    words = saved(split_names(names.select("name").filter("name is not null").distinct(), counts, seeds), "name-words")
    split = join_small(names, words, "name", "left", row_bytes=200)
    tokens = split.select("key", F.explode_outer(F.transform("words", lambda word: F.concat("part", word))).alias("token"))
    tokens = saved(tokens.join(pages.select("key", "bad"), "key"), "url-words")
    sizes = pages.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).first()

    used = tokens.filter("token is not null").groupBy("token").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    used = saved(used, "url-tokens")
    bad, good = (n or 0 for n in used.agg(F.sum("bad"), F.sum("good")).first())
    # Log-odds of a word against those of all words; a word seen once or twice stays near zero.
    share = (bad + 1) / (bad + good + 2)
    weight = F.log((F.col("bad") + SMOOTHING * share) / (F.col("good") + SMOOTHING * (1 - share))) - math.log(share / (1 - share))
    # Decimals add up to the same sum in any order.
    weights = used.select("token", weight.cast("decimal(18,12)").alias("weight"))
    prior = math.log((sizes.bad + 1) / (sizes.good + 1))
    scored = join_small(tokens.select("key", "token"), weights, "token", "left", row_bytes=100)
    odds = F.lit(prior) + F.coalesce(F.sum("weight").cast("double"), F.lit(0.0))
    return scored.groupBy("key").agg((1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), odds))))).alias("unwanted"))


def filter_urls(pages: DataFrame, rules: DataFrame, seeds: frozenset[str] = SEEDS) -> DataFrame:
    """``id, host, path, rule, verdict, unwanted`` for each row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``. The verdict is that of the longest rule that
    fits; without one, the classifier blocks what is more likely unwanted than not. Null URLs and
    those without ``://`` have an empty host and path, and no words. Pages with a null ``html`` are
    judged by what others taught. Rows that repeat an id are judged each. Other columns are ignored.
    """
    seed = f"(?<![a-z])({'|'.join(sorted(seeds))})(?![a-z])"
    # Most pages hold no seed word even in their markup, which then needs no removal.
    spoken = F.when(F.lower("html").rlike(seed), plain_text("html").rlike(seed)).when(F.col("html").isNotNull(), False)
    urls = numbered(pages.select(F.col("page_id").cast("long").alias("id"), F.col("url").cast("string").alias("url"), spoken.alias("bad")), "key", "id", "url")
    host, path = host_and_path(F.col("url"))
    urls = saved(urls.select("key", "id", host.alias("host"), path.alias("path"), "bad"), "urls")
    scores = classify(urls, word_counts(pages.select(F.col("html").alias("text"))), seeds)
    judged = urls.join(ruled(urls, rules), "key", "left").join(scores, "key")
    verdict = F.coalesce("verdict", F.when(F.col("unwanted") > 0.5, "block").otherwise("allow"))
    return judged.select("id", "host", "path", "rule", verdict.alias("verdict"), "unwanted")
