"""Phrases whose words occur together more often than chance, by sorting suffixes.

Every word of a text starts a suffix: itself and the words after it, up to the
longest phrase, ending with its piece of text.  Suffixes are routed by their
leading words, so that all occurrences of a phrase meet in one task.  There a
multikey three-way quicksort of suffix pointers compares one word at a time:
the suffixes equal to the pivot are the occurrences of one phrase, their number
is its count, and any partition smaller than the least count is abandoned
unsorted.  As usual with quicksort, small partitions are finished directly.

Equal suffixes are counted before the shuffle.  Suffixes led by one of the most
frequent words are routed by their next word as well, and by a third one if
that is frequent too; the parts' counts are then added up.  A pair of frequent
words has a fixed number of parts, so a longer input does not give more of them.

Defined results: A-Z are lowered; phrases do not cross the characters in
``PIECE_ENDS``; a null text is empty; a null language counts as one of its own,
``UNKNOWN``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paybatch.llm.columns import ascii_lower
from paybatch.session import materialize, ship_package

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"
LONGEST = 3
#: Words whose suffixes are counted together before the shuffle.
CHUNK = 1 << 20
#: Words that hold at least one in this many of all words are split further: at most as many.
FREQUENT = 1000
#: Suffixes that one task sorts at a time, about.
ROUTE_ROWS = 1_000_000
#: Parts that the suffixes led by a pair of frequent words are spread over, at most.
PAIR_PARTS = 16
#: Partitions up to this size are sorted directly.
SMALL = 4096
#: Candidates that are ranked together before the overall ranking.
RANKED = 100_000

_TO_DOT = bytes.maketrans(PIECE_ENDS.encode(), b"." * len(PIECE_ENDS))


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, with b"." wherever a piece ends."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_DOT).replace(b".", b" . ").split()


def word_counts(docs: DataFrame) -> DataFrame:
    """For documents (lang, text): lang, word, f."""
    words = F.explode(F.split(ascii_lower(F.col("text")), "[ \t.,;:!?\n\x0b\x0c\r]+"))
    return docs.select("lang", words.alias("word")).filter("word != ''").groupBy("lang", "word").agg(
        F.count("*").alias("f"))


class _Suffixes:
    """The words of one language in the order of their texts, as numbers."""

    def __init__(self):
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"."]  # piece ends are number 0
        self.parts, self.count = [], 0

    def add(self, words: list[bytes]) -> None:
        own = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        self.parts += [own, np.zeros(1, dtype=np.int64)]
        self.count += len(words)

    def routed(self, routes: int, frequent: set[bytes]) -> pd.DataFrame:
        """Distinct suffixes of two words or more, a row per route: route, words, word numbers in rows, counts."""
        from xxhash import xxh64_intdigest

        own = np.concatenate([*self.parts, np.zeros(LONGEST, dtype=np.int64)])
        rows = np.stack([own[at:len(own) - LONGEST + at] for at in range(LONGEST)], axis=1)
        rows = rows[(rows[:, 0] > 0) & (rows[:, 1] > 0)]
        rows[:, 2][rows[:, 1] == 0] = 0
        rows, counts = _distinct(rows, len(self.numbers))

        words = np.array(list(self.numbers), dtype=object)
        hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        often = np.fromiter((w in frequent for w in words), dtype=bool, count=len(words))
        route = hashes[rows[:, 0]]
        split = often[rows[:, 0]]
        route = np.where(split, route * 31 + hashes[rows[:, 1]], route)
        split &= often[rows[:, 1]]
        route = np.where(split, route * 31 + hashes[rows[:, 2]] % PAIR_PARTS, route) % routes
        route = np.where(split, -1 - route.astype(np.int64), route.astype(np.int64))
        order = np.argsort(route, kind="stable")
        return _by_route(route[order], rows[order], counts[order], words)


def _by_route(route: np.ndarray, rows: np.ndarray, counts: np.ndarray, words: np.ndarray) -> pd.DataFrame:
    """Suffixes sorted by route, in one row per route, with the words numbered anew in each.

    All routes are numbered at once: there may be many, with few suffixes each.
    """
    starts = np.flatnonzero(np.diff(route, prepend=route[:1] - 1))
    ends = np.append(starts[1:], len(route))[:len(starts)]
    part = np.repeat(np.arange(len(starts)), ends - starts)
    used = rows > 0  # 0 is still the end of a piece
    keys, places = np.unique((part[:, None] * len(words) + rows)[used], return_inverse=True)
    first = np.searchsorted(keys, np.arange(len(starts) + 1) * len(words))
    local = np.zeros(rows.shape, dtype="<i4")
    local[used] = places - np.broadcast_to(first[part][:, None], rows.shape)[used] + 1
    names = words[keys % len(words)].tolist()
    numbers, totals = local.tobytes(), counts.astype("<i4").tobytes()
    width = 4 * LONGEST
    return pd.DataFrame({
        "route": route[starts],
        "words": [b" ".join(names[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())],
        "rows": [numbers[width * a:width * b] for a, b in zip(starts.tolist(), ends.tolist())],
        "counts": [totals[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]})


def _distinct(rows: np.ndarray, numbers: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of three numbers below ``numbers``, and how often each occurs."""
    if numbers > 1 << 21:  # only where one text alone has millions of distinct words
        return np.unique(rows, axis=0, return_counts=True)
    keys, counts = np.unique(rows[:, 0] << 42 | rows[:, 1] << 21 | rows[:, 2], return_counts=True)
    low = (1 << 21) - 1
    return np.stack((keys >> 42, keys >> 21 & low, keys & low), axis=1), counts


def count_phrases(rows: np.ndarray, counts: np.ndarray, least: list[int]) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Phrases of the sorted suffixes: (a suffix of each, length, count).

    ``least[d]`` is the smallest count worth finding for phrases of d + 1 words;
    it must not fall as phrases get longer.
    """
    waiting = [(np.arange(len(rows)), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        if len(pointers) <= SMALL:
            yield from _finish(rows, counts, pointers, depth, least)
            continue
        words = rows[pointers, depth]
        pivot = words[len(words) // 2]
        for side in (pointers[words < pivot], pointers[words > pivot]):
            if counts[side].sum() >= least[depth]:
                waiting.append((side, depth))
        same = pointers[words == pivot]
        total = counts[same].sum()
        if pivot and total >= least[depth]:
            yield same[:1], depth + 1, np.array([total])
            if depth + 1 < rows.shape[1]:
                waiting.append((same, depth + 1))


def _finish(rows: np.ndarray, counts: np.ndarray, pointers: np.ndarray, depth: int, least: list[int]):
    """The same for a small partition whose suffixes agree in their first ``depth`` words."""
    if not len(pointers):
        return
    pointers = pointers[np.lexsort(rows[pointers, depth:].T[::-1])]
    new = np.zeros(len(pointers), dtype=bool)
    new[0] = True
    for at in range(depth, rows.shape[1]):
        words = rows[pointers, at]
        new[1:] |= words[1:] != words[:-1]
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(counts[pointers], starts)
        found = (totals >= least[at]) & (words[starts] > 0)
        yield pointers[starts[found]], at + 1, totals[found]


def phrase_counts(docs: DataFrame, least: int, routes: dict[str, int], frequent: set[bytes]) -> DataFrame:
    """Phrases of 2 to ``LONGEST`` words with at least ``least`` occurrences: lang, phrase, n_words, a.

    ``routes`` holds the number of routes of each language that needs several.
    """
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = defaultdict(_Suffixes)

        def flush() -> Iterator[pd.DataFrame]:
            for lang, suffixes in held.items():
                table = suffixes.routed(routes.get(lang, 1), frequent)
                table.insert(0, "lang", lang)
                yield table
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held[lang].add(tokens(text))
                if sum(s.count for s in held.values()) >= CHUNK:
                    yield from flush()
        yield from flush()

    def sort(parts: pd.DataFrame) -> pd.DataFrame:
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[b""]
        rows = []
        for words, own in zip(parts["words"], parts["rows"]):
            common = np.array([0, *map(numbers.__getitem__, words.split())], dtype=np.int32)
            rows.append(common[np.frombuffer(own, dtype="<i4")].reshape(-1, LONGEST))
        rows = np.concatenate(rows)
        counts = np.concatenate([np.frombuffer(c, dtype="<i4") for c in parts["counts"]]).astype(np.int64)
        words = [w.decode("utf-8", "surrogatepass") for w in numbers]
        # pairs of frequent words are spread over tasks: any part of their count matters
        split = parts["route"].iloc[0] < 0
        found = [(" ".join(words[w] for w in rows[pointer, :length]), length, total)
                 for pointers, length, totals in count_phrases(rows, counts, [1, 1, least] if split else [least] * LONGEST)
                 for pointer, total in zip(pointers, totals) if length > 1]
        return pd.DataFrame(found, columns=["phrase", "n_words", "a"]).assign(lang=parts["lang"].iloc[0])[
            ["lang", "phrase", "n_words", "a"]]

    routed = docs.mapInPandas(route, "lang string, route long, words binary, rows binary, counts binary")
    found = routed.groupBy("lang", "route").applyInPandas(sort, "lang string, phrase string, n_words int, a long")
    return found.groupBy("lang", "phrase", "n_words").agg(F.sum("a").alias("a")).filter(F.col("a") >= least)


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n, score.

    A phrase seen ``a`` times is cut in two where its parts, seen l and r times,
    explain it best; its score is a * a / (l * r) in millionths.  Phrases that
    mostly occur inside one longer phrase are left to it.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = materialize(word_counts(docs))
    totals = materialize(words.groupBy("lang").agg(F.sum("f").alias("n")))
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    often = words.groupBy("word").agg(F.sum("f").alias("f")).filter(F.col("f") * FREQUENT >= n_words)
    frequent = {r.word.encode("utf-8", "surrogatepass") for r in often.collect()}  # FREQUENT words at most

    large = totals.filter(F.col("n") >= ROUTE_ROWS).collect()  # one language in ROUTE_ROWS words at most
    routes = {r.lang: r.n // ROUTE_ROWS + 1 for r in large}

    phrases = materialize(phrase_counts(docs, least, routes, frequent))
    scored = _scored(phrases, words.filter(F.col("f") >= least))
    kept = materialize(scored.join(_inside_longer(phrases), ["lang", "phrase"], "left_anti"))
    return _best(kept, top).join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with l, r and score of the cut that scores lowest, the first of equals."""
    parts = words.select("lang", F.col("word").alias("part"), "f").unionByName(
        phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f")))
    split = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    cuts = phrases.select("lang", "phrase", "n_words", "a", cut.alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(split, F.col("k") + 1, F.col("n_words") - F.col("k")), " ").alias("rest"))
    counted = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"])
               .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"]))
    exact = "cast({} as decimal(15,0))".format
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})")
    return counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """Phrases of which at least half the occurrences lie inside one longer phrase."""
    split = F.split("phrase", " ")
    inner = [F.struct(F.array_join(F.slice(split, start, length), " ").alias("phrase"))
             for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    longer = phrases.filter(F.col("n_words") == LONGEST).select("lang", F.explode(F.array(*inner)).alias("inner"), "a")
    most = longer.groupBy("lang", F.col("inner.phrase").alias("phrase")).agg(F.max("a").alias("longer"))
    return phrases.join(most, ["lang", "phrase"]).filter("100 * longer >= 50 * a").select("lang", "phrase")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """Each language's ``top`` rows, ranked in parts first so that no task sees a whole language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(scored.count() // RANKED + 1))
    leading = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(
        F.col("place") <= top).drop("place")
    return leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(
        F.col("rank") <= top)
