"""Encode and decode texts with a word-level BPE file, merging by a contiguous array of ranks.

A word is an array of parts with the merge rank of each neighbouring pair.
The lowest rank is found by scanning the array, its boundary is deleted and
the ranks beside it are looked up anew, until no pair can merge.  For short
words this scan is cheaper than a heap, which only the rare long ones get.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: White space that certainly separates words for the tokenizer.
GAPS = re.compile(r"[ \t\n\v\f\r]+")
#: Latin letters, all composed: such a word is one piece and lower-casing is all that changes it.
SIMPLE = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Such letters with ASCII marks that neither join a word nor begin a special token; a piece ends where the one kind meets the other.
MARKED = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ!-&(-/:;=-@\[-`{-~]+")
PIECES = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:;=-@\[-`{-~]+")
#: Words and pieces of words remembered by one process; beyond it the memory starts afresh.
WORDS, MANY_PIECES = 500_000, 900_000
#: Parts beyond which a heap finds the lowest rank.
LONG = 200
#: A merge is one number, its rank before the id of the merged part.
IDS = 1 << 20
NONE = 1 << 60

#: Number of ids, the ids as text, and the decoded text.
Entry = tuple[int, str, str]


class WordBpe:
    """The merges and names of a tokenizer file whose words carry an end mark."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.vocab: dict[str, int] = vocab
        #: Ids of a pair -> rank of the merge and id of the merged part.
        self.merges = {(vocab[a], vocab[b]): rank * IDS + vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.names = {i: name for name, i in (vocab | self.special).items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.library = Tokenizer.from_file(path)
        #: How the tokenizer writes each byte as a character.
        self.letters = {c: self.library.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100)) if c.isalpha()}
        self.known: dict[str, Entry] = {}
        self.pieces: dict[str, Entry] = {}

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece, given in the characters that stand for its bytes."""
        symbols = [*piece[:-1], piece[-1] + self.end]
        parts = [self.vocab[s] for s in symbols if s in self.vocab]
        find = self.merges.get
        ranks = [find(pair, NONE) for pair in zip(parts, parts[1:])]
        if len(ranks) > LONG:
            return self.merge_long(parts, ranks)
        while ranks:
            low = min(ranks)
            if low == NONE:
                break
            at = ranks.index(low)
            parts[at] = low % IDS
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = find((parts[at], parts[at + 1]), NONE)
            if at:
                ranks[at - 1] = find((parts[at - 1], parts[at]), NONE)
        return parts

    def merge_long(self, parts: list[int], ranks: list[int]) -> list[int]:
        """The same merges in the same order, with the pairs in a heap."""
        size, find = len(parts), self.merges.get
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(rank, at) for at, rank in enumerate(ranks) if rank != NONE]
        heapq.heapify(heap)
        while heap:
            low, at = heapq.heappop(heap)
            further = after[at]
            # A part that was merged into another is -1, which no pair has.
            if further == size or find((parts[at], parts[further]), NONE) != low:
                continue
            parts[at], parts[further] = low % IDS, -1
            after[at] = after[further]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size and (rank := find((parts[left], parts[after[left]]), NONE)) != NONE:
                    heapq.heappush(heap, (rank, left))
        return [p for p in parts if p >= 0]

    def word(self, word: str) -> list[int]:
        """Ids of text without a gap, special tokens in it included."""
        if SIMPLE.fullmatch(word):
            lower = word.lower()
            return self.merge(lower if lower.isascii() else "".join([self.letters.get(c, c) for c in lower]))
        ids = []
        for k, part in enumerate(self.marks.split(word)):
            if k % 2:
                ids.append(self.special[part])
            elif part:
                clean = self.library.normalizer.normalize_str(part)
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(clean):
                    ids += self.merge(piece)
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; a null text has none."""
        return [i for word in GAPS.split(text or "") if word for i in self.word(word)]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids: their names with a space between, as the file names no decoder."""
        return " ".join([self.names[i] for i in ids])

    def entry(self, ids: list[int]) -> Entry:
        return len(ids), " ".join(map(str, ids)), self.decode(ids)

    def piece(self, piece: str) -> Entry:
        """What a run of letters or marks becomes."""
        lower = piece.lower()
        found = self.pieces.get(lower)
        if found is None:
            if len(self.pieces) >= MANY_PIECES:
                self.pieces.clear()
            found = self.pieces[lower] = self.entry(self.word(lower))
        return found

    def learn(self, words: list[str]) -> None:
        """Remember what each new word becomes."""
        new = {word for word in words if word not in self.known}
        if len(self.known) + len(new) > WORDS:
            self.known.clear()
            new = set(words)
        for word in new:
            if MARKED.fullmatch(word):
                pieces = [self.piece(p) for p in PIECES.findall(word)]
                self.known[word] = pieces[0] if len(pieces) == 1 else (sum([p[0] for p in pieces]), " ".join([p[1] for p in pieces]), " ".join([p[2] for p in pieces]))
            else:
                self.known[word] = self.entry(self.word(word))


@functools.cache
def word_bpe(path: str) -> WordBpe:
    """The merges of a tokenizer file, loaded once in each Python process."""
    return WordBpe(path)


RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode its ids, and return digests of both.

    One row per input row: doc_id, n_tokens, ids_sha256 (of the decimal ids
    with a space between) and decoded_sha256 (of the decoded text in UTF-8).
    A null text counts as empty, which has no ids.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for text in batch.column(1):
                words = [w for w in GAPS.split(text.as_py() or "") if w]
                try:
                    found = [bpe.known[w] for w in words]
                except KeyError:
                    bpe.learn(words)
                    found = [bpe.known[w] for w in words]
                found = [f for f in found if f[0]]
                counts.append(sum([f[0] for f in found]))
                ids.append(hashlib.sha256(" ".join([f[1] for f in found]).encode()).hexdigest())
                decoded.append(hashlib.sha256(" ".join([f[2] for f in found]).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, RESULT)
