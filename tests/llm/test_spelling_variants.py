"""Spelling variants against a comparison of all pairs; all words are made up for the tests."""

import random
from collections import Counter

import pytest

from cropcast.llm.shared import stored
from cropcast.llm.spelling_variants import dropped_letters, near_words, spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def test_variants_equal_all_pairs(spark):
    rng = random.Random(2)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("aabcéßÿt", k=rng.randint(6, 9)))
        for _ in range(8):
            counts[word] = max(counts[word], rng.choice([3, 5, 7, 26, 130, 700]))
            place, letter = rng.randrange(len(word)), rng.choice("abcéz")
            word = "tbc" * (len(word) < 6) + rng.choice([word[:place] + word[place + 1 :], word[:place] + letter + word[place + rng.randint(0, 1) :]])
    texts = [" ".join([word] * (n // 2)) + "1" + (word.replace("a", "A") + ",") * (n - n // 2) for word, n in counts.items()]
    rows = [(text, 1, "x") for text in [*texts, None, "", "short Éa 12", "aaaaaa"]]
    counts["aaaaaa"] += 1
    words = {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    near = {a: [b for b in words if _one_edit(a, b)] for a in words}
    most = {a: min(bs, key=lambda b: (-words[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in most.items() if words[b] >= 5 * words[a]}
    found = spelling_variants(spark.createDataFrame(rows, "text string, n int, word string").repartition(3)).collect()
    assert len(found) == len(words) and len(form) > 20
    for row in found:
        root = row["word"]
        while root in form:
            root = form[root]
        want = form.get(row["word"])
        assert tuple(row) == (row["word"], want, root, words[row["word"]], len(near[row["word"]]), words.get(want))


def test_odd_input(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling_variants(none).columns == ["word", "form", "root", "n", "n_near", "form_n"] and spelling_variants(none).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(none, least_length=5)


def test_no_table_of_words_is_broadcast(spark):
    words = stored(spark.createDataFrame([("kitale", 9), ("kitales", 5)], "word string, n long"))
    for found in (near_words(words), spelling_variants(spark.createDataFrame([("kitale " * 30 + "kitales " * 5,)], "text string"))):
        assert found.count() == 2
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("parts, groups", [(1, 5), (2, 3), (3, 1)])
def test_near_multisets_share_a_signature(parts, groups):
    rng = random.Random(parts)
    for _ in range(300):
        a = rng.choices("etaoinshé", k=8)
        b = a[1:] + rng.choices("etaoinshé", k=rng.randint(0, 1))
        assert any(sorted(set_a) == sorted(set_b) for set_a, set_b in (
            ([x for x in a if x not in dropped], [x for x in b if x not in dropped]) for dropped in dropped_letters(2, parts, groups)))
