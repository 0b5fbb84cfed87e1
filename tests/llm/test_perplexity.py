"""Word statistics and the Kneser-Ney model against plain Python; bands on made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import perplexity

SCHEMA = "doc_id long, text string, lang string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = Counter(tuple(words[n:n + 5]) for n in range(len(words) - 4))
    covered = {m for n in range(len(words) - 4) if runs[tuple(words[n:n + 5])] > 1 for m in range(n, n + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: syllables of two languages, some noise, repeats and odd rows."""
    rng = np.random.default_rng(3)
    syllables = {"aa": ["ba", "lo", "mi", "ten", "ri"], "bb": ["kru", "zak", "öst", "vie", "nn"]}

    def prose(lang, words):
        return " ".join("".join(rng.choice(syllables[lang], rng.integers(1, 4))) for _ in range(words)) + "."

    rows = [(n, prose(lang, int(rng.integers(40, 300))), lang, "x") for n, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(1000 + n, "".join(rng.choice(list("qxj#%&w 0"), 900)), "aa", "x") for n in range(5)]  # noise
    rows += [(2000, None, "aa", "x"), (2001, "", None, "x"), (2002, " \n\v ", "aa", "x"), (2003, "one two", "aa", "x"),
             (2004, "a b c d e f g " * 30, "bb", "x"), (2005, "Same line\n\nsame line\nSame line\r\nSame line \x0b\n \n" * 2, "aa", "x"),
             (2006, prose("aa", 60_000), "aa", "x"), (2007, prose("bb", 200), None, "x"), (None, prose("bb", 200), "bb", "x"), (0, "again", "aa", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_report(docs):
    rows = perplexity.quality_report(docs).collect()
    texts = Counter((row.doc_id, *statistics(row.text or "")) for row in docs.collect())
    assert Counter(tuple(row[:6]) for row in rows) == texts
    assert all(row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words) for row in rows)
    assert not any(row.kept and row.base_failed for row in rows)
    kept = {row.doc_id: row.kept for row in rows if row.doc_id != 0}
    assert not any(kept[1000 + n] for n in range(5))
    assert sum(kept[n] for n in range(1, 300)) >= 297 and kept[2006] and kept[None]
    assert [row.perplexity for row in rows if row.doc_id in (2000, 2001)] == [None, None]
    assert sorted(map(str, rows)) == sorted(map(str, perplexity.quality_report(docs.repartition(7)).collect()))
    assert perplexity.quality_report(docs.limit(0)).count() == 0


def test_runs_do_not_depend_on_pieces(monkeypatch):
    text = np.frombuffer("Two  words,\n\n and  ünmore 12 ".encode() * 40, np.uint8)
    whole = np.concatenate(list(perplexity.packed_runs(text)))
    monkeypatch.setattr(perplexity, "_PIECE", 7)
    assert np.array_equal(np.concatenate(list(perplexity.packed_runs(text))), whole)


def test_probabilities_equal_plain_kneser_ney():
    rng = np.random.default_rng(1)
    runs, counts = np.unique(rng.integers(0, 4, (3000, 5)) @ (32 ** np.arange(4, -1, -1)), return_counts=True)
    model = perplexity.KneserNey.build(runs, counts)
    unpack = lambda run: tuple(int(run) >> 5 * place & 31 for place in range(4, -1, -1))
    tables = {5: {unpack(run): int(n) for run, n in zip(runs, counts)}}
    for length in range(4, 0, -1):
        tables[length] = Counter(run[1:] for run in tables[length + 1])

    def discount(table, times):
        n = [0] + [sum(v == i for v in table.values()) for i in range(1, 5)]
        if not all(n[1:]):
            return 0.5
        i = min(times, 3)
        return min(max(i - (i + 1) * n[1] / (n[1] + 2 * n[2]) * n[i + 1] / n[i], 0.01), i - 0.01)

    def chance(run):
        if not run:
            return 1 / 32
        table = tables[len(run)]
        after = {key: n for key, n in table.items() if key[:-1] == run[:-1]}
        if not after:
            return chance(run[1:])
        spare = sum(discount(table, n) for n in after.values())
        own = after[run] - discount(table, after[run]) if run in after else 0
        return (own + spare * chance(run[1:])) / sum(after.values())

    asked = np.r_[runs[::40], [(31 << 20) + 5, 7, 33]]
    assert np.allclose(model.log_chances(asked), [math.log(chance(unpack(run))) for run in asked])
    context = 1 << 20 | 2 << 15 | 3 << 10 | 0 << 5
    assert math.isclose(np.exp(model.log_chances(context + np.arange(32))).sum(), 1)
