"""Quality rules for texts: word statistics and a perplexity band per language.

A modified Kneser-Ney model over runs of five characters is counted by Spark
over all texts. Characters fall into 32 classes, so the model has at most 2^25
runs whatever the input, and fits every worker; it is kept as sorted arrays of
packed runs with their probabilities. A text whose mean log-probability lies too
far above or below that of its language (repetitive text, or noise) is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import CASED, text_bytes, word_hashes, word_runs
from tillroll.plans.workspace import checkpoint_root

ORDER, _BITS = 5, 5
_CLASSES = 1 << _BITS
#: Characters scored at a time, so that memory doesn't grow with a text.
_PIECE = 1 << 20


def _classes() -> np.ndarray:
    """Class of each byte: white space, 26 letters, digits, punctuation, other signs, and two for bytes beyond ASCII."""
    classes = np.full(256, 29, np.uint32)
    classes[:33] = 0
    classes[ord("a"):ord("z") + 1] = classes[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    classes[ord("0"):ord("9") + 1] = 27
    classes[list(b".,;:?'\"()-")] = 28
    classes[128:192], classes[192:] = 30, 31
    return classes


_CODES = _classes()
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def packed_runs(text: np.ndarray) -> Iterator[np.ndarray]:
    """The five classes that end at each character, packed into 25 bits; white space counts once."""
    before = np.zeros(ORDER - 1, np.uint32)
    for start in range(0, len(text), _PIECE):
        codes = np.r_[before, _CODES[text[start:start + _PIECE]]]
        new = (codes > 0) | np.r_[True, codes[:-1] > 0]
        new[:ORDER - 1] = True
        codes = codes[new]
        runs = np.zeros(len(codes) - ORDER + 1, np.uint32)
        for place in range(ORDER):
            runs = runs << np.uint32(_BITS) | codes[place:len(runs) + place]
        before = codes[1 - ORDER:]
        yield runs


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each packed run occurs in all texts: run and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BITS * ORDER, np.int64)
        for batch in batches:
            waiting, held = [], 0
            for text in text_bytes(batch["text"]):
                for runs in packed_runs(text):
                    waiting.append(runs)
                    held += len(runs)
                    if held >= _PIECE:
                        _add(counts, waiting)
                        waiting, held = [], 0
            _add(counts, waiting)
        seen = np.flatnonzero(counts)
        for start in range(0, len(seen), _PIECE):
            part = seen[start:start + _PIECE]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], names=["run", "n"])

    return docs.select("text").mapInArrow(count, "run int, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _add(counts: np.ndarray, waiting: list[np.ndarray]) -> None:
    if waiting:
        runs, times = np.unique(np.concatenate(waiting), return_counts=True)
        counts[runs] += times


@dataclass(frozen=True)
class _Order:
    """Runs of one length, sorted, with their probabilities; contexts, sorted, with the share left to shorter runs."""

    runs: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more; half a count where too few such counts exist to tell."""
    n = [np.count_nonzero(counts == times) for times in range(1, 5)]
    if not all(n):
        return np.array([0, 0.5, 0.5, 0.5])
    share = n[0] / (n[0] + 2 * n[1])
    return np.r_[0, [np.clip(i - (i + 1) * share * n[i] / n[i - 1], 0.01, i - 0.01) for i in (1, 2, 3)]]


@dataclass(frozen=True)
class KneserNey:
    """Interpolated modified Kneser-Ney probabilities of a character class after the four before it."""

    orders: tuple[_Order, ...]

    @classmethod
    def build(cls, runs: np.ndarray, counts: np.ndarray) -> KneserNey:
        """From all runs of full length, sorted; shorter ones count the distinct classes before them."""
        levels = [(runs.astype(np.int64), counts)]
        for length in range(ORDER - 1, 0, -1):
            levels.append(np.unique(levels[-1][0] & (1 << _BITS * length) - 1, return_counts=True))
        orders: list[_Order] = []
        for length, (keys, times) in enumerate(reversed(levels), 1):
            taken = _discounts(times)[np.minimum(times, 3)]
            contexts, starts = np.unique(keys >> _BITS, return_index=True)
            if not len(keys):
                return cls(())
            totals, spare = np.add.reduceat(times, starts), np.add.reduceat(taken, starts)
            own = np.searchsorted(contexts, keys >> _BITS)
            shorter = np.full(len(keys), 1 / _CLASSES)
            if orders:
                shorter = orders[-1].chances[np.searchsorted(orders[-1].runs, keys & (1 << _BITS * (length - 1)) - 1)]
            left = spare / totals
            orders.append(_Order(keys, (times - taken) / totals[own] + left[own] * shorter, contexts, left))
        return cls(tuple(orders))

    def log_chances(self, runs: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probabilities of packed runs, seen before or not."""
        chances = np.full(len(runs), 1 / _CLASSES)
        for length, order in enumerate(self.orders, 1):
            ends = runs.astype(np.int64) & (1 << _BITS * length) - 1
            place = np.minimum(np.searchsorted(order.runs, ends), len(order.runs) - 1)
            context = np.minimum(np.searchsorted(order.contexts, ends >> _BITS), len(order.contexts) - 1)
            left = np.where(order.contexts[context] == ends >> _BITS, order.left[context], 1)
            chances = np.where(order.runs[place] == ends, order.chances[place], left * chances)
        return np.log(chances)


def train(docs: DataFrame) -> KneserNey:
    """Count all texts and build the model; at most 2^25 runs reach the Spark driver."""
    counted = count_runs(docs).toArrow()
    runs, counts = counted["run"].to_numpy(), counted["n"].to_numpy()
    order = np.argsort(runs)
    return KneserNey.build(runs[order], counts[order])


def word_statistics(text: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text's UTF-8 bytes."""
    words = word_hashes(text, CASED)
    lines = [line for line in text.tobytes().split(b"\n") if line.strip(b" \t\v\f\r")]
    runs = word_runs(words, 5)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + 5, -1)
    inside = (CASED[text] != 0) & ((text & 0xC0) != 0x80)
    return (len(words), int(inside.sum()), int(_SYMBOLS[text].sum()), len(lines) - len(set(lines)),
            int(np.count_nonzero(np.cumsum(covered)[:len(words)])))


_SCORED = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_runs long, surprise double"


def score_texts(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Word statistics of every text, its length in runs and their mean negative log-probability (NULL if empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.empty(1 << _BITS * ORDER, np.float32)
        filled = np.zeros(len(known), bool)
        for batch in batches:
            found = []
            for text in text_bytes(batch["text"]):
                total, length = 0.0, 0
                for runs in packed_runs(text):
                    new = runs[~filled[runs]]
                    if len(new):
                        new = np.unique(new)
                        known[new], filled[new] = -shared.value.log_chances(new), True
                    total, length = total + known[runs].sum(dtype=np.float64), length + len(runs)
                found.append((*word_statistics(text), length, total / length if length else None))
            columns = [pa.array(values) for values in zip(*found)] if found else [pa.array([])] * 7
            columns = [column.cast(pa.int64()) for column in columns[:6]] + [columns[6].cast(pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["lang"], *columns],
                                             names=[part.split()[0] for part in _SCORED.split(", ")])

    return docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").mapInArrow(score, _SCORED)


@dataclass(frozen=True)
class Rules:
    """Limits a text must keep."""

    least_words: int = 10
    most_repeated_percent: int = 20
    #: Half the width of a language's band, in median distances from its middle.
    band: float = 7.0
    #: Below about this many characters, names and stock phrases widen the band.
    short: int = 200
    #: Beyond this many, the band narrows no further: texts differ by topic however long they are.
    long: int = 10_000


def quality_report(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Judge every text: word statistics, base_failed, kept and perplexity per row of ``docs``.

    A text fails with fewer than ``least_words`` words, or if over
    ``most_repeated_percent`` of them stand in five-word runs that occur twice
    or more. Of the others, those outside the perplexity band of their ``lang``
    (NULL is a language of its own) are not kept. The mean over n characters
    varies with 1 / sqrt(n), and so does the band's width, up to ``long`` characters. A NULL or empty text
    has no words and fails; its perplexity is NULL.
    """
    checkpoint_root(docs.sparkSession)
    scored = score_texts(docs, train(docs)).checkpoint()
    failed = (F.col("n_words") < rules.least_words) | (
        100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col("n_words"))
    judged = scored.withColumn("base_failed", failed)
    usual = judged.filter("NOT base_failed")
    noise = (1 + rules.short / F.col("n_runs")) / F.sqrt(F.least("n_runs", F.lit(rules.long)))
    middles = usual.groupBy(F.col("lang").alias("_lang")).agg(F.percentile_approx("surprise", 0.5, 10000).alias("_middle"))
    placed = judged.join(middles, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang").withColumn(
        "_distance", F.abs(F.col("surprise") - F.col("_middle")) / noise)
    widths = placed.filter("NOT base_failed").groupBy(F.col("lang").alias("_lang")).agg(
        F.percentile_approx("_distance", 0.5, 10000).alias("_width"))
    banded = placed.join(widths, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    usual_text = F.coalesce(F.col("_distance") <= rules.band * F.col("_width"), F.lit(False))
    return banded.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & usual_text).alias("kept"), F.exp("surprise").alias("perplexity"))
