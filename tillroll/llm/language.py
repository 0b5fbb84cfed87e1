"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, over hashed
letter n-grams of the whole text, says which half of the languages a text
belongs to; the language whose codeword fits the answers with the least
weighted loss wins, so single wrong bits are outvoted. Texts whose two best
languages fit about equally well are flagged as ambiguous. The classifiers
follow from sums of n-gram shares per language, which Spark adds up over all
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import text_bytes

UNKNOWN = "und"
_WIDTH = 1 << 12
_PIECE = 1 << 20
#: Shares are summed as whole multiples of 1 / _UNIT, so that sums don't depend on their order.
_UNIT = 1 << 20
#: Below this distance between the best and the second score a text is ambiguous.
_CLEAR = 0.1


def _letter_codes() -> np.ndarray:
    """Letters in lower case and all bytes beyond ASCII have codes of their own; the rest separates words."""
    codes = np.zeros(256, np.uint32)
    codes[ord("a"):ord("z") + 1] = codes[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    codes[128:] = np.arange(32, 160)
    return codes


_CODES = _letter_codes()


def _lettered(text: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter of any script; most texts show one in their first bytes."""
    start = _CODES[text[:256]]
    return bool(((start > 0) & (start < 27)).any()) or any(map(str.isalpha, text.tobytes().decode("utf-8", "replace")))


def ngram_profile(text: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed 1-, 2- and 3-grams within and around words (length 1)."""
    counts = np.zeros(_WIDTH)
    for start in range(0, len(text), _PIECE):
        codes = _CODES[text[start:start + _PIECE]]
        codes = np.r_[np.uint32(0), codes[(codes > 0) | np.r_[True, codes[:-1] > 0]], np.uint32(0)]
        grams = np.zeros(len(codes), np.uint32)
        for size in range(3):
            grams = grams[:len(codes) - size] * np.uint32(2654435761) + codes[size:] + np.uint32(1)
            if size == 0:
                keep = grams[codes > 0]
            else:
                keep = grams
            counts += np.bincount((keep * np.uint32(2246822519)) >> np.uint32(20), minlength=_WIDTH)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 per language: every way to split up to 6 languages, random splits beyond."""
    if n <= 6:
        splits = np.arange(1, 2 ** max(n - 1, 0))
        return np.array([1 - 2 * (splits >> place & 1) for place in range(n)]).reshape(n, len(splits))
    codes = np.random.default_rng(31).choice([-1, 1], (n, int(np.ceil(12 * np.log2(n)))))
    return codes[:, np.abs(codes.sum(axis=0)) < n]


@dataclass
class LanguageModel:
    """Languages, their codewords, one linear classifier per bit (weights and offset) and the weight of its answer."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], means: np.ndarray, squares: np.ndarray) -> LanguageModel:
        """Linear discriminants between the mean profiles of both sides of each bit.

        ``means`` and ``squares`` hold each language's mean n-gram shares and
        their mean squares. Answers are about -1 and 1 in the middle of the
        sides; a bit is trusted by how far these lie apart beside the spread.
        """
        codes = codewords(len(languages))
        spread = (squares - means**2).clip(0).mean(axis=0) + 1e-4 if languages else np.ones(_WIDTH)
        weights, offsets, trust = np.zeros((_WIDTH, codes.shape[1]), np.float32), np.zeros(codes.shape[1]), np.ones(codes.shape[1])
        for bit, sides in enumerate(codes.T):
            up, down = means[sides > 0].mean(axis=0), means[sides < 0].mean(axis=0)
            direction = (up - down) / spread
            reach = max(direction @ (up - down) / 2, 1e-9)
            weights[:, bit], offsets[bit] = direction / reach, -(direction @ (up + down) / 2) / reach
            trust[bit] = np.sqrt(reach) / (1 + np.sqrt(reach))
        return cls(languages, codes, weights, offsets, trust)

    def scores(self, profiles: np.ndarray) -> np.ndarray:
        """Share of belief in each language, by the trusted logistic losses against its codeword."""
        answers = profiles @ self.weights + self.offsets
        losses = np.logaddexp(0, -4 * answers[:, None, :] * self.codes[None]) @ (2 * self.trust)
        belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return belief / belief.sum(axis=1, keepdims=True)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, fixed by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all texts with a ``lang`` outside the held-out third.

    Each task sums the n-gram profiles of its texts by language; the Spark driver
    receives one sum per language and n-gram slot, whatever the number of texts.
    """
    known = docs.filter("lang IS NOT NULL AND doc_id IS NOT NULL").filter(~held_out(F.col("doc_id")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch["lang"].to_pylist(), text_bytes(batch["text"])):
                if not _lettered(text):
                    continue
                profile = ngram_profile(text)
                held = sums.setdefault(label, np.zeros((3, _WIDTH), np.int64))
                held += np.stack([np.ones(_WIDTH), np.rint(profile * _UNIT), np.rint(profile**2 * _UNIT)]).astype(np.int64)
        for label, held in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([label] * _WIDTH), pa.array(np.arange(_WIDTH, dtype=np.int32)), *map(pa.array, held)],
                                             names=["lang", "slot", "n", "share", "square"])

    parts = known.select(F.col("lang").cast("string").alias("lang"), "text").mapInArrow(add, "lang string, slot int, n long, share long, square long")
    rows = parts.groupBy("lang", "slot").agg(*[F.sum(name).alias(name) for name in ("n", "share", "square")]).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    place = {language: n for n, language in enumerate(languages)}
    means, squares = np.zeros((2, len(languages), _WIDTH))
    at = (np.array([place[language] for language in rows["lang"].to_pylist()], int), rows["slot"].to_numpy().astype(int))
    means[at], squares[at] = (rows[name].to_numpy() / rows["n"].to_numpy() / _UNIT for name in ("share", "square"))
    return LanguageModel.fit(languages, means, squares)


def identifier(model: LanguageModel):
    """A function of a text column: struct of language, score (0 to 1) and ambiguous, all NULL for texts without a letter.

    The model must know a language.
    """

    @F.arrow_udf("struct<language string, score double, ambiguous boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        best, scores, unclear = [], [], []
        for start in range(0, len(texts), 128):
            part = list(text_bytes(texts.slice(start, 128)))
            belief = model.scores(np.array([ngram_profile(text) for text in part]))
            ranked = np.sort(np.c_[np.zeros(len(belief)), belief], axis=1)
            for text, top, score, second in zip(part, belief.argmax(axis=1), ranked[:, -1], ranked[:, -2]):
                known = _lettered(text)
                best.append(model.languages[top] if known else None)
                scores.append(score if known else None)
                unclear.append(bool(score - second < _CLEAR) if known else None)
        return pa.StructArray.from_arrays(
            [pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(unclear, pa.bool_())],
            names=["language", "score", "ambiguous"])

    return identify


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous`` from the text alone.

    Columns of these names are replaced. A NULL text, or one without a letter, is
    ``und`` with score 0, as is every text if the model knows no language. Whole
    texts are read.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "lang_ambiguous": F.lit(True)})
    found = docs.withColumn("_found", identifier(model)(F.coalesce("text", F.lit(""))))
    return found.withColumns({
        "lang_pred": F.coalesce("_found.language", F.lit(UNKNOWN)),
        "lang_score": F.coalesce("_found.score", F.lit(0.0)),
        "lang_ambiguous": F.coalesce("_found.ambiguous", F.lit(True)),
    }).drop("_found")


def language_report(docs: DataFrame) -> DataFrame:
    """Train on the labelled part and predict every document: doc_id, held_out, lang_pred, score, ambiguous."""
    found = predict(docs.select("doc_id", "text"), train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))
