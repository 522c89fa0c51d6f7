"""The language models and the search for leaked benchmark items against plain
versions of both. Texts are made up at random for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlens.llm import languages, leaks


def _kneser_ney(words):
    """P(last character | those before) of a run of up to four characters, by
    the definition of interpolated Kneser-Ney smoothing."""
    counts = {4: Counter(text[i : i + 4] for text in (f"   {w} " for w in words) for i in range(len(text) - 3))}
    for size in (3, 2, 1):  # in how many longer runs each run stands last
        counts[size] = Counter(run[1:] for run in counts[size + 1])
    discounts = {}
    for size, own in counts.items():
        once, twice = (sum(n == k for n in own.values()) for k in (1, 2))
        discounts[size] = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5

    def probability(run):
        if not run:
            return 1 / 4096
        same = {other: n for other, n in counts[len(run)].items() if other[:-1] == run[:-1]}
        lower = probability(run[1:])
        if not same:
            return lower
        discount = discounts[len(run)]
        return (max(same.get(run, 0) - discount, 0) + discount * len(same) * lower) / sum(same.values())

    return probability


@pytest.mark.parametrize("letters", ["abc", "aeioustrn", "éè一жz"])
def test_probabilities_are_those_of_plain_kneser_ney(spark, letters):
    rng = random.Random(letters)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(150)]
    rows = [(" ".join(words[i : i + 10]), "made up") for i in range(0, 150, 10)]
    (model,) = languages.learn(spark.createDataFrame(rows, "text string, lang string")).models
    plain = _kneser_ney(words)
    runs = ["".join(rng.choices(letters + " q", k=4)) for _ in range(500)]
    packed = np.array([sum(ord(c) << 16 * (3 - k) for k, c in enumerate(run)) for run in runs], np.uint64)
    assert np.allclose(model.probabilities(packed), [plain(run) for run in runs], rtol=1e-9)


def _fewest_edits(item, text):
    """Between ``item`` and any stretch of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (word != other), above[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("seed", range(3))
def test_leaks_are_those_of_comparing_every_item_with_every_document(spark, seed):
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(12)]  # few words, so that items nearly match by chance too
    items = [rng.choices(words, k=rng.randint(3, 30)) for _ in range(30)]
    docs = []
    for _ in range(60):
        text = rng.choices(words, k=rng.randint(0, 60))
        copy = list(rng.choice(items))
        for _ in range(rng.randint(0, 1 + len(copy) // 5)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
            copy = copy or ["w0"]
        at = rng.randint(0, len(text))
        docs.append(text[:at] + copy + text[at:])
    want = defaultdict(int)
    for d, text in enumerate(docs):
        for i, item in enumerate(items):
            edits = _fewest_edits(item, text)
            if edits <= int(len(item) * leaks.EDITS_PER_WORD):
                want[d, i] = edits
    table = lambda rows, name: spark.createDataFrame([(n, " ".join(row)) for n, row in enumerate(rows)], f"{name} bigint, text string")
    found = leaks.find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert len(want) > 40 and {(r.doc_id, r.item_id): r.edits for r in found} == want and len(found) == len(want)
