"""Judge documents by rules that vote, weighted by accuracies learned from how the rules agree.

Each rule votes for good text, for bad text, or abstains.  Documents with the
same votes are alike, so the whole corpus boils down to one count for each
pattern of votes.  Expectation-maximisation over these counts estimates how
often each rule is right, without any labels, and gives each pattern its
probability of being good text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.scratch import stage

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
LOWER = re.compile(r"[a-zß-öø-ÿ]")
#: A word of letters with at most one punctuation mark after it.
PLAIN = re.compile(r"(?<!\S)[^\W\d_]+[.,;:!?]?(?!\S)")
#: The end of a sentence.
STOPS = re.compile(r"\w[.!?](?!\S)")

GOOD, BAD, ABSTAIN = 2, 1, 0
#: Never reached: the rule doesn't vote for good text.
NEVER = -1.0
#: Name of each rule with the value up to which it votes for good text, and the one from which it votes for bad.
#: Most rules only know signs of bad text; lacking one sign says little, so they abstain then.
RULES = {
    "odd_word_share": (0.08, 0.25),
    "words_per_sentence": (60.0, 250.0),
    "symbols_per_word": (NEVER, 0.25),
    "bare_symbol_share": (NEVER, 0.15),
    "exclamations_per_word": (NEVER, 0.4),
    "capital_share": (NEVER, 0.6),
    "repeated_window_share": (NEVER, 0.3),
    "same_as_word_before_share": (NEVER, 0.15),
    "repeated_line_share": (NEVER, 0.5),
}
PATTERNS = 3 ** len(RULES)

MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, votes int"
)


def measure(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """Counts of one whole text (words, their characters, symbols, repeated lines, repeated words) and its rule values."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        return (0, 0, len(data) - len(data.translate(None, SYMBOLS)), 0, 0), ()
    chars = len(text) - (len(data) - len(data.translate(None, BLANKS)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    repeated = covered = 0
    if len(seen) < len(windows):
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(covered, i)
                covered = i + 3
    capitals = len(UPPER.findall(text))
    letters = capitals + len(LOWER.findall(text))
    values = (
        1 - len(PLAIN.findall(text)) / n,
        n / max(0.5, len(STOPS.findall(text))),
        symbols / n,
        len([w for w in words if len(w) == 1 and w in SYMBOLS]) / n,
        data.count(b"!") / n,
        capitals / max(1, letters),
        repeated / n,
        len([1 for a, b in zip(words, words[1:], strict=False) if a == b]) / n,
        1 - len(set(lines)) / len(lines),
    )
    return (n, chars, symbols, len(lines) - len(set(lines)), repeated), values


def vote(values: tuple[float, ...]) -> int:
    """The rules' votes as one number in base three; a text without words gets no votes."""
    pattern = 0
    for value, (good, bad) in zip(values, RULES.values(), strict=False):
        pattern = 3 * pattern + (GOOD if value <= good else BAD if value >= bad else ABSTAIN)
    return pattern


def votes_of(pattern: np.ndarray) -> np.ndarray:
    """One row per pattern, one column per rule."""
    return pattern[:, None] // 3 ** np.arange(len(RULES))[::-1] % 3


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of good text for each pattern, and the rules' accuracies.

    For good and for bad text apart, every rule has its chances to vote for
    good, for bad, or to abstain.  At first a pattern counts as bad as far as
    its votes say so.  Ten documents of typical votes are added to either side
    throughout, so that a few documents can't turn a rule around.
    """
    cast = np.stack([votes == v for v in (ABSTAIN, BAD, GOOD)]).astype(float)
    typical = np.array([[0.60, 0.35, 0.05], [0.60, 0.01, 0.39]])
    against, in_favour = cast[1].sum(axis=1), cast[2].sum(axis=1)
    posterior = (in_favour + 1) / (in_favour + 3 * against + 1.2)
    for _ in range(rounds):
        share = np.stack([1 - posterior, posterior]) * counts
        seen = np.einsum("sp,vpr->svr", share, cast) + 10 * typical[:, :, None]
        chances = seen / seen.sum(axis=1, keepdims=True)
        prior = (share.sum(axis=1) + [2, 8]) / (counts.sum() + 10)
        fit = np.log(prior)[:, None] + np.einsum("vpr,svr->sp", cast, np.log(chances))
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -500, 500)))
        if np.abs(posterior - before).max() < 1e-9:
            break
    right = prior[0] * chances[0, 1] + prior[1] * chances[1, 2]
    wrong = prior[0] * chances[0, 2] + prior[1] * chances[1, 1]
    return posterior, right / (right + wrong)


def judge_documents(docs: DataFrame, keep_from: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with its counts, votes, probability of good text and whether it is kept.

    ``base_failed`` marks texts of fewer than 50 words or with over half of
    their words in repeated three-word windows; they are never kept.  The
    others are kept from a probability of ``keep_from``.  A null text has no
    words.  Null and repeated ids are judged row by row, and other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in MEASURES.split(", ")]
        types = [pa.int64()] * 6 + [pa.bool_(), pa.int32()]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                counts, values = measure(text.as_py())
                rows.append((*counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0], vote(values)))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            arrays = [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types[1:], strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    measured = stage(texts.mapInArrow(run, MEASURES), "quality-votes")
    # At most PATTERNS rows, at any size of the corpus.
    found = measured.where("n_words > 0").groupBy("votes").count().collect()
    patterns = np.array([r["votes"] for r in found], np.int64)
    posterior = estimate(votes_of(patterns), np.array([r["count"] for r in found], float))[0] if found else []
    known = docs.sparkSession.createDataFrame(
        [(int(p), float(q)) for p, q in zip(patterns, posterior, strict=True)], "votes int, p_good double"
    )
    judged = measured.join(F.broadcast(known), "votes", "left").withColumn("p_good", F.coalesce("p_good", F.lit(0.0)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("p_good") >= keep_from)).alias("kept"), "p_good", "votes",
    )
