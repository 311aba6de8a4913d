"""Groups of spellings that differ by one letter, led by the common form.

Words one edit apart have letter multisets at most two apart, as binary vectors
over (letter, occurrence). PartEnum signatures find such vectors exactly: the
letters are dealt to groups, and each signature keeps the letters of some of the
groups, so that two multisets at most two apart agree on at least one signature
(Arasu, Ganti and Kaushik, 2006). One edit also leaves the start or the end of a
word alone, so a signature is joined together with each of these. Pairs from
that equi-join are then compared letter by letter.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.llm.shared import stored

RUN = "[A-Za-zÀ-ÿ]+"
#: Frequent letters first, so that dealing them in turn gives groups of like weight.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
#: Letters at the start or the end of a word, one of which one edit leaves alone in words of at least twice as many.
END = 3


def dropped_letters(distance: int = 2, parts: int = 1, groups: int = 5) -> list[str]:
    """For each PartEnum signature the letters that it leaves out.

    ``LETTERS`` are dealt to ``parts`` times ``groups`` groups. Of two
    multisets ``distance`` apart, some part differs in at most
    ``(distance + 1) / parts - 1`` places, rounded up, so in as many of its
    groups; there is a signature for every choice of the others.
    """
    differing = -(-(distance + 1) // parts) - 1
    found = []
    for part in range(parts):
        for left_out in combinations(range(groups), differing):
            kept = {part * groups + group for group in range(groups) if group not in left_out}
            found.append("".join(x for k, x in enumerate(LETTERS) if k % (parts * groups) not in kept))
    return found


def word_counts(texts: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its count ``n`` over all whole texts; A to Z count as a to z."""
    runs = texts.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(RUN), F.lit(0))).alias("run"))
    spelled = runs.where(F.length("run") >= least_length).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return spelled.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of ``words`` (``word``, ``n``) one inserted, deleted or replaced code point apart.

    Returns ``word``, ``n``, ``near`` and ``near_n``. Words have at least
    ``2 * END`` letters, all of them in ``LETTERS``.
    """
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    signed = words.select("word", "n", letters.alias("_letters"))
    ends: list[Column] = [F.substring("word", 1, END), F.right("word", F.lit(END))]
    keys = [
        F.xxhash64(F.lit(k), F.lit(side), end, F.translate("_letters", dropped, ""))
        for k, dropped in enumerate(dropped_letters())
        for side, end in enumerate(ends)
    ]
    signed = signed.select("word", "n", F.explode(F.array(*keys)).alias("_key"))
    others = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "_key")
    met = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    # Spark judges the exploded side by the files below it, a small part of its size, and would broadcast it
    pairs = signed.join(others.hint("merge"), "_key").where(met).select("word", "n", "near", "near_n").distinct()
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def spelling_variants(texts: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The words of all ``texts`` (``text``), each with the more common spelling that it seems to be a variant of.

    A word's ``form`` is the most frequent of the words one edit away (of
    equally frequent ones the first in code-point order), if it occurs at
    least ``times`` as often as the word; ``root`` is where following the forms
    ends. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``. ``least_length`` is at least 6. A null or empty text has no
    words; repeated rows count each time; other columns are ignored.
    """
    if least_length < 2 * END:
        raise ValueError(f"words need at least {2 * END} letters")
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    words = stored(word_counts(texts, least_length, least_count))
    # the smallest of (-n, word) is the most frequent word, and the first of equally frequent ones
    most = F.min(F.struct((-F.col("near_n")).alias("less_n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), most.alias("_most"))
    common = -F.col("_most.less_n") >= times * F.col("n")
    near = stored(
        near.select("word", "n_near", F.when(common, F.col("_most.word")).alias("form"), F.when(common, -F.col("_most.less_n")).alias("form_n"))
    )
    roots = _roots(near.where("form is not null").select("word", F.col("form").alias("root")))
    return (
        words.join(near.hint("merge"), "word", "left")
        .join(roots.hint("merge"), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``root`` from word to word to its end; each round doubles the steps taken, and counts grow with each step."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        longer = stored(forms.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")))
        forms = longer.select("word", "root")
        if longer.where("_moved").isEmpty():
            return forms
