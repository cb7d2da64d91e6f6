"""Score whole texts by a recurrent language model that is trained on the corpus itself.

Words are counted over all training texts.  A recurrent network predicts the
most frequent ones and how likely any other word is; which other word it is
follows from the counts.  Tasks train on their own texts side by side, and
their weights are averaged after each round.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.recurrent_net import CLASSES, HIDDEN, WINDOW, Adam, Weights, learn_window, new_weights, score
from footfall.llm.scratch import stage
from footfall.llm.tokens import ranges
from footfall.llm.words import slices, word_hashes

#: Stands for the end of a text among the word hashes, and for the start before its first word.
END = np.uint64(0x656E64)
#: Words that the network knows; the first stands for all others.
KNOWN = 32 * CLASSES
#: Words whose counts every task holds; rarer ones are looked up by a join.
FREQUENT = 200_000
#: Training texts that share an update.
TOGETHER = 128
#: Parts of the training texts; weights are averaged after each.
PARTS = 3
#: Tasks whose weights are averaged in one place.
NEIGHBOURS = 256


def token_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text with the end after them."""
    for a, b in slices(texts):
        words, first = word_hashes(texts[a:b], lower=True)
        words = np.insert(words, first[1:], END)
        bounds = first + np.arange(len(first))
        yield from (words[x:y] for x, y in zip(bounds[:-1], bounds[1:], strict=True))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            words, counts = np.unique(np.concatenate(list(token_lists(batch.column(0)))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


class Counts:
    """Counts of the most frequent words, the most frequent of all first."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        rank = np.lexsort((words, -counts))
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        place = np.empty(len(rank), np.int64)
        place[rank] = np.arange(len(rank))
        #: Number of each word for the network; 0 for those it doesn't know.
        self.ids = np.where(place[order] < KNOWN - 1, place[order] + 1, 0)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The network's number of each word, and its count, or -1 where it isn't held here."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.full(len(words), -1)
        at = np.searchsorted(self.words, words).clip(0, len(self.words) - 1)
        found = self.words[at] == words
        return np.where(found, self.ids[at], 0), np.where(found, self.counts[at], -1)


def _dump(weights: Weights) -> bytes:
    file = io.BytesIO()
    np.savez(file, **weights)
    return file.getvalue()


def _load(data: bytes) -> Weights:
    with np.load(io.BytesIO(data)) as file:
        return dict(file)


TEXTS = "row long, doc_id long, held_out boolean, n_tokens long, known long, held double, others double, n_others long"
NUMBERED = TEXTS + ", part int, words binary, word long, n long"
SCORED = TEXTS + ", network double"


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def _numberer(counts: Counts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each text with the network's numbers of its words, and one for each of its words whose count isn't at hand."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts, sums, rare_rows, rare_words = [], [], [], []
            for k, words in enumerate(token_lists(batch.column(1))):
                ids, found = counts.find(np.append(END, words))
                texts.append(ids.astype("<u2").tobytes())
                ids, found = ids[1:], found[1:]
                here, other = np.log10(found + 1, where=found >= 0, out=np.zeros(len(found))), ids == 0
                rare = words[found < 0]
                sums.append((len(words), len(words) - len(rare), here.sum(), here[other].sum(), int(other.sum())))
                rare_rows.append(np.full(len(rare), row + k))
                rare_words.append(rare)
            if not texts:
                continue
            rows = row + np.arange(len(texts))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*sums, strict=True), types, strict=True)]
            empty = [pa.nulls(len(texts), pa.int64())] * 2
            parts = pa.array((rows + (row >> 40)) % PARTS, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column(0), batch.column(2), *columns, parts, pa.array(texts, pa.binary()), *empty], names=_names(NUMBERED))
            pairs = np.concatenate(rare_rows), np.concatenate(rare_words)
            order = np.lexsort(pairs)
            rows, words = pairs[0][order], pairs[1][order].view(np.int64)
            first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (words[1:] != words[:-1]))) if len(words) else order
            times = np.diff(np.append(first, len(words)))
            nulls = [pa.nulls(len(first), t) for t in (pa.int64(), pa.bool_(), *types, pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(rows[first]), *nulls, pa.array(words[first]), pa.array(times)], names=_names(NUMBERED))
            row += len(texts)

    return number


def side_by_side(texts: list[np.ndarray], random: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All windows of the texts, those of one text in order on one line.

    Each step gives the lines that go on, which of them begin a text, and the
    words given and wanted (-1 after a text's end), a line each.
    """
    if not texts:
        return
    sizes = np.array([len(x) for x in texts])
    windows, ends = -(-(sizes - 1) // WINDOW), np.cumsum(sizes)
    waiting = [(0, k) for k in range(min(TOGETHER, len(texts)))]
    lines: list[list[int]] = [[] for _ in waiting]
    for i in np.argsort(-windows, kind="stable").tolist():
        length, k = waiting[0]
        lines[k].append(i)
        heapq.heapreplace(waiting, (length + int(windows[i]), k))
    order = np.concatenate([random.permutation(line) for line in lines])
    lengths = np.array([windows[line].sum() for line in lines])
    first, words = np.cumsum(lengths) - lengths, np.concatenate(texts)
    text = np.repeat(order, windows[order])
    number = ranges(np.zeros(len(order), np.int64), windows[order])
    for at in range(int(lengths.max())):
        on = np.flatnonzero(lengths > at)
        now = first[on] + at
        end = ends[text[now]][:, None]
        places = end - sizes[text[now]][:, None] + number[now][:, None] * WINDOW + np.arange(WINDOW + 1)
        found = np.where(places < end, words[np.minimum(places, end - 1)].astype(np.int64), -1)
        yield on, number[now] == 0, found[:, :-1], found[:, 1:]


WEIGHTS = "part int, n double, weights binary"


def _trainer(weights: Weights, round_: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        random, own = np.random.default_rng([round_, task]), {k: v.copy() for k, v in weights.items()}
        optimiser, seen = Adam(own, 0.014 / (1 + round_) ** 0.5), 0
        for batch in batches:
            states = np.zeros((TOGETHER, HIDDEN), np.float32)
            for on, begins, given, wanted in side_by_side([np.frombuffer(x, "<u2") for x in batch.column(0).to_pylist()], random):
                states[on[begins]] = 0
                real = wanted.T >= 0
                gradient, states[on] = learn_window(own, given.T.clip(0), wanted.T.clip(0), real, states[on])
                optimiser.update(gradient)
                seen += int(real.sum())
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([task // NEIGHBOURS], pa.int32()), pa.array([float(seen)]), pa.array([_dump(own)], pa.binary())], names=["part", "n", "weights"])

    return train


def average(found: list[tuple[float, bytes]]) -> tuple[float, Weights]:
    """Mean of weights, by the number of words each has learned from."""
    total, out = sum(n for n, _ in found), {}
    for n, data in found:
        for k, v in _load(data).items():
            out[k] = out.get(k, 0) + v * np.float32(n / total)
    return total, out


def _average(table: pa.Table) -> pa.Table:
    total, weights = average(list(zip(table["n"].to_pylist(), table["weights"].to_pylist(), strict=True)))
    return pa.Table.from_arrays([pa.array([table["part"][0].as_py() // NEIGHBOURS], pa.int32()), pa.array([total]), pa.array([_dump(weights)], pa.binary())], names=["part", "n", "weights"])


def _scorer(weights: Weights) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The network's log10 probability of each numbered text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [np.frombuffer(x.as_buffer(), "<u2") for x in batch.column(batch.num_columns - 1)]
                network = score(weights, [x[1:] for x in texts], int(texts[0][0])) / np.log(10)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(network)], names=_names(SCORED))

    return run


def score_documents(docs: DataFrame, held_out: Column, rounds: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a network trained on the texts not ``held_out``.

    One row per input row: doc_id, held_out, n_tokens (its words and one end),
    n_known (tokens that the training texts hold), train_tokens, base_score
    (by smoothed counts alone) and score.  A null text is only its end.  A null
    ``held_out`` counts as held out.  Null and repeated ids are scored row by
    row, and other columns are ignored.  Without any training text all tokens
    are unknown.  In each of ``rounds`` rounds the network learns from every word
    of the training texts, each text from its start to its end.
    """
    docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    training = docs.where(~F.col("held_out")).select("text")
    counts = stage(training.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    size = F.floor(8 * F.log2("n")).alias("size")
    # A few hundred rows: how many words there are of each order of frequency.
    sizes = counts.groupBy(size).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("size")).collect()
    total, distinct = sum(r["n"] for r in sizes), sum(r["words"] for r in sizes)
    held, least = 0, float("inf")
    for r in sizes:
        held += r["words"]
        if held > FREQUENT:
            break
        least = r["size"]
    # At most FREQUENT rows.
    frequent = counts.where(size >= least).toArrow() if sizes and least < float("inf") else None
    known = Counts(frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()) if frequent else Counts(np.empty(0, np.uint64), np.empty(0, np.int64))
    shares = np.bincount(known.ids, known.counts, minlength=KNOWN)
    others, kinds = total - shares[1:].sum(), distinct - int((known.ids > 0).sum())
    shares[0] = others
    weights = new_weights(shares)
    numbered = stage(docs.select("doc_id", "text", "held_out").mapInArrow(_numberer(known), NUMBERED), "numbered-texts")
    for turn in range(PARTS * rounds if total else 0):
        learned = numbered.where(~F.col("held_out") & (F.col("part") == turn % PARTS)).select("words")
        found = learned.mapInArrow(_trainer(weights, turn), WEIGHTS)
        for _ in range(2):
            found = found.groupBy("part").applyInArrow(_average, WEIGHTS)
        # One row for every 16 million tasks; none if this part has no text.
        if found := found.collect():
            weights = average([(r["n"], bytes(r["weights"])) for r in found])[1]
    texts = numbered.where("word is null").select(*_names(TEXTS), "words")
    texts = stage(texts.mapInArrow(_scorer(weights), SCORED), "scored-texts")
    looked_up = numbered.where("word is not null").select("row", "word", F.col("n").alias("times")).join(counts.where(size < least) if least < float("inf") else counts, "word")
    rare = looked_up.groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare"), F.sum("times").alias("n_rare"))
    texts = texts.join(rare, "row", "left")
    rest = F.coalesce("rare", F.lit(0.0))
    return texts.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("held") + rest - F.col("n_tokens") * np.log10(total + distinct + 1).item()).alias("base_score"),
        (F.col("network") + F.col("others") + rest - F.col("n_others") * np.log10(others + kinds + 1).item()).alias("score"),
    )
