"""Tell the language of texts by error-correcting output codes.

Every language has a codeword of bits.  Each bit splits the languages in two
sides, and a binary classifier over n-grams of bytes says which side a text is
on.  A text gets the language whose codeword fits all bits best, so
one or two wrong bits do no harm.  Bits count by how reliable they were for
that language, and a text with two codewords almost alike is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.scratch import stage
from footfall.llm.tokens import as_binary

ORDERS = (2, 3, 4)
#: Hashed n-grams of each order; the first stands for none.
SLOTS = 1 << 14
#: Bits of the codewords at most, as far as so many splits exist.
BITS = 31
#: Places of a text beyond this number make its bits no surer, so a text of two languages stays unsure.
SURE = 12
#: Bytes handled at once.
STRETCH = 1 << 18
#: ASCII letters in lower case, a space for every other ASCII character, and all bytes of other letters as they are.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:128] = 0x20
PLAIN[97:123] = PLAIN[65:91] = np.arange(97, 123)

RESULT = "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean"


def n_grams(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the slot of the n-gram at every place; 0 where the text that ends at ``ends`` is over."""
    letters = PLAIN[data]
    padded = np.append(letters, np.zeros(max(ORDERS), np.uint8)).astype(np.uint32)
    for k, order in enumerate(ORDERS):
        code = np.zeros(len(data), np.uint32)
        for i in range(order):
            code |= padded[i : i + len(data)] << np.uint32(8 * i)
        slots = ((code * np.uint32(2654435769)) >> np.uint32(18)).astype(np.int64)
        slots[slots == 0] = 1
        slots[ends <= np.arange(len(data)) + order - 1] = 0
        yield slots + k * SLOTS


def stretches(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Whole texts in short stretches: the text of every place and its n-grams."""
    offsets, data = as_binary(texts)
    for start in range(int(offsets[0]), int(offsets[-1]), STRETCH):
        stop = min(start + STRETCH, int(offsets[-1]))
        further = min(stop + max(ORDERS), int(offsets[-1]))
        text = np.searchsorted(offsets, np.arange(start, further), "right") - 1
        yield text[: stop - start], [s[: stop - start] for s in n_grams(data[start:further], offsets[text + 1] - start)]


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; no bit repeats another or its opposite."""
    random = np.random.default_rng(languages)
    if 2 ** (languages - 1) - 1 <= BITS:
        others = range(1, languages)
        sides = [s for n in range(1, languages) for s in combinations(others, n)]
        return np.array([[1 if i in s else -1 for s in sides] for i in range(languages)]).reshape(languages, -1)
    best = np.empty((0, 0))
    for _ in range(200):
        # Half of the languages on each side; the set with the greatest distance between any two codewords counts.
        code = np.stack([random.permutation(np.arange(languages) % 2 * 2 - 1) for _ in range(BITS)], axis=1)
        closest = (code @ code.T - 2 * BITS * np.eye(languages)).max()
        if not best.size or closest < least:
            best, least = code, closest
    return best


def letters_in(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any alphabet."""
    offsets, data = as_binary(texts)
    plain = np.append(0, np.cumsum((PLAIN[data[offsets[0] : offsets[-1]]] != 0x20) & (data[offsets[0] : offsets[-1]] < 128)))
    found = plain[offsets[1:] - offsets[0]] > plain[offsets[:-1] - offsets[0]]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


class Languages:
    """Codewords, the weight of every n-gram for each bit and the weight of each bit for each language."""

    def __init__(self, names: list[str], counts: np.ndarray) -> None:
        self.names = np.array([*names, "und"], object)
        self.code = codewords(len(names))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        sides = [[shares[self.code[:, b] == side].mean(axis=0) for side in (1, -1)] for b in range(self.code.shape[1])]
        self.weights = np.array([np.log(a) - np.log(b) for a, b in sides], np.float32).reshape(-1, counts.shape[1]).T.copy()
        self.weights[::SLOTS] = 0
        self.trust = np.full(self.code.shape, 1 / max(1, self.code.shape[1]))

    def bits(self, texts: pa.Array) -> np.ndarray:
        """How surely each text is on the first side of every bit, as a log-odds number."""
        sums, count = np.zeros((len(texts), self.weights.shape[1])), np.zeros(len(texts))
        for text, slots in stretches(texts):
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            sums[text[starts]] += np.add.reduceat(sum(self.weights[s] for s in slots), starts, axis=0)
            count += np.bincount(text, minlength=len(texts))
        count = np.maximum(count, 1)
        return sums * (np.minimum(count, SURE) / count)[:, None]

    def learn_trust(self, right: np.ndarray) -> None:
        """Weigh the bits of each language by the share of its texts that they put on the right side."""
        self.trust = (right + 1e-3) / (right + 1e-3).sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language of each text, its probability, and that of the next best one."""
        bits = self.bits(texts)
        loss = np.stack([np.logaddexp(0, -bits * code) @ trust for code, trust in zip(self.code, self.trust, strict=True)], axis=1)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        fit /= fit.sum(axis=1, keepdims=True)
        order = np.argsort(-fit, axis=1, kind="stable")
        rows = np.arange(len(fit))
        second = fit[rows, order[:, 1]] if len(self.code) > 1 else np.zeros(len(fit))
        return order[:, 0], fit[rows, order[:, 0]], second


def _count(names: list[str]):
    """Number of times that a task's texts of each language hold each n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(names) * len(ORDERS) * SLOTS, np.int64)
        for batch in batches:
            language = np.searchsorted(names, batch.column("lang").to_pylist()) * len(ORDERS) * SLOTS
            for text, slots in stretches(batch.column("text")):
                for s in slots:
                    sums += np.bincount(language[text] + s, minlength=len(sums))
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], names=["slot", "n"])

    return count


def identify_languages(
    docs: DataFrame,
    held_out: Column,
    learn_from: int = 20_000,
    unsure: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The language of every whole text, learned from the texts that are not ``held_out``.

    Columns: doc_id, held_out, lang_pred, score (the language's probability among
    those learned) and ambiguous (another language has a probability above ``unsure``).

    About ``learn_from`` texts of each language are learned from, or all if it has
    fewer.  Texts without a language or without text teach nothing.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text if there is nothing to
    learn from.  Where ``held_out`` is null the text is held out.  Repeated rows count as often as they occur.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col(text_col).cast("string").alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    )
    known = rows.where("not held_out and lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    model = None
    if names:
        share = F.create_map(*[F.lit(x) for name in names for x in (name, int(2**31 * min(1, learn_from / sizes[name])))])
        sample = stage(known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**31)) < share[F.col("lang")]).select("text", "lang"), "language-samples")
        found = sample.mapInArrow(_count(names), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(names) * len(ORDERS) * SLOTS)
        counts[found["slot"].to_numpy()] = found["n"].to_numpy()
        model = Languages(names, counts.reshape(len(names), -1))

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            right = np.zeros(model.code.shape)
            for batch in batches:
                language = np.searchsorted(names, batch.column("lang").to_pylist())
                np.add.at(right, language, model.bits(batch.column("text")) * model.code[language] > 0)
            at = np.indices(right.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(right.ravel())], names=["lang", "bit", "n"])

        right = np.zeros(model.code.shape)
        for r in sample.mapInArrow(judge, "lang long, bit long, n double").groupBy("lang", "bit").agg(F.sum("n").alias("n")).collect():
            right[r["lang"], r["bit"]] = r["n"] / sizes[names[r["lang"]]]
        model.learn_trust(right)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            best, score, second = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts))
            readable = letters_in(texts) if model else np.zeros(len(texts), bool)
            if readable.any():
                best, score, second = model.predict(texts)
            lang = np.where(readable, model.names[best], "und") if model else np.full(len(texts), "und", object)
            columns = [pa.array(lang, pa.string()), pa.array(np.where(readable, score, 0.0)), pa.array(readable & (second > unsure))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], names=["doc_id", "held_out", "lang_pred", "score", "ambiguous"])

    return rows.select("doc_id", "held_out", "text").mapInArrow(predict, RESULT)
