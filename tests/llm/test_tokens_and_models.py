"""Token files, packing, word BPE, scores, votes, search and chats on small invented rows."""

import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.chat_format import format_conversations
from footfall.llm.language_model import score_documents, side_by_side
from footfall.llm.packing import pack_documents
from footfall.llm.quality_votes import judge_documents
from footfall.llm.recurrent_net import CLASSES, HIDDEN, learn_window, new_weights, predict, step
from footfall.llm.scratch import new_folder
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokens import tokenizer_path
from footfall.llm.top_k_search import top_k
from footfall.llm.word_bpe import WordBpe, encode_and_decode
from footfall.llm.word_packing import pack, unpack

SCHEMA = "doc_id long, text string, part string, start string"
#: Invented texts with odd white space, marks and letters.
TEXTS = ["Hello  world.\n\nIt's 42 é日本 ", "", None, " a\tb <|endoftext|> c", "x" * 3000, "word " * 2000, "\u0085 İß ́"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "p", None) for i, t in enumerate(TEXTS)] + [(None, "no id", "p", None), (3, TEXTS[3], "p", None)], SCHEMA)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_words_round_trip():
    r = np.random.default_rng(1)
    for n in (0, 1, 59, 1024, 1025, 5000):
        for bits in (1, 7, 16, 60, 63):
            numbers = r.integers(0, 2**bits, n, np.uint64)
            assert (unpack(pack(numbers.copy())) == numbers).all()


def test_token_files_hold_all_ids_in_order(spark, docs):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    path = new_folder(spark, "test-token-files")
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    start, want = 0, []
    for i, text in [(None, "no id"), *sorted([*enumerate(TEXTS), (3, TEXTS[3])], key=lambda x: x[0])]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect()), key=lambda r: r[1]) == want


def test_packing_places_every_token_once(docs):
    rows = pack_documents(docs.where("doc_id != 3"), tokenizer_path("byte_bpe_50k.json"), end_id=0).collect()
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc(ids[at : at + r.length]))
            at += r.length
        assert at == (0 if i == 3 else len(ids))
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) in [2**k for k in range(11)]


def test_word_bpe_equals_the_library(docs):
    path = tokenizer_path("word_bpe_49k.json")
    own, library, r = WordBpe(path), Tokenizer.from_file(path), random.Random(5)
    letters = [*"abThe Z'sé日9,.İΣς \n\t", "<|endoftext|>", " ", "́"]
    for text in [t or "" for t in TEXTS] + ["".join(r.choices(letters, k=12)) for _ in range(3000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    for word in ["".join(r.choices("abcheistTE!,.'<é9", k=r.choice([3, 7, 400]))) for _ in range(3000)] + ["".join(r.choices("abctheiou", k=300_000))]:
        own.learn([word])
        ids = library.encode(word, add_special_tokens=False).ids
        assert own.known[word] == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
    assert encode_and_decode(docs, path).count() == docs.count()


def test_network_beats_word_counts_on_held_out_texts(spark):
    """Invented language in which every word decides the next."""
    r, rows = random.Random(2), []
    for i in range(2000):
        at = r.randrange(50)
        rows.append((i, " ".join(f"w{(at + 7 * k) % 50}" for k in range(r.randrange(1, 90))), "p", None))
    scored = score_documents(spark.createDataFrame([*rows, (2000, None, "p", None)], SCHEMA), F.col("doc_id") % 5 == 0, rounds=6)
    sums = scored.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert sums[2] == 401 and sums[0] > 0.9 * sums[1]
    none = score_documents(spark.createDataFrame([], SCHEMA), F.lit(False))
    assert none.count() == 0


def test_counts_and_base_scores_equal_brute_force(spark):
    """Invented texts over a few words, with a null, an empty and a long one."""
    r = random.Random(9)
    texts = [" ".join(r.choices(["The", "the", "cat", "É", "é", "sat\u00a0on", *map(str, range(40))], k=r.randrange(30))) for _ in range(60)]
    rows = dict(enumerate([*texts, None, "", "a\x0bb\x1cc  unseen", "long " * 50_000]))
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for i, t in rows.items()}
    seen = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(seen.values())
    got = score_documents(spark.createDataFrame([(i, t, "p", None) for i, t in rows.items()], SCHEMA), F.col("doc_id") % 3 == 0).collect()
    assert len(got) == len(rows)
    for x in got:
        words = tokens[x.doc_id]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert x.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words))
        assert x.held_out == (x.doc_id % 3 == 0) and math.isfinite(x.score)


def test_training_goes_through_whole_texts_in_order():
    """Invented texts of 2 to 900 numbers."""
    random = np.random.default_rng(1)
    texts = [np.append(i, random.integers(0, 1000, random.integers(1, 900))) for i in range(300)]
    seen, lines = [], {}
    for on, begins, given, wanted in side_by_side(texts, random):
        for k, new, before, after in zip(on, begins, given, wanted, strict=True):
            real = after >= 0
            if new:
                lines[k] = [before[0]]
                seen.append(lines[k])
            assert lines[k][-1] == before[0]
            lines[k].extend(after[real])
    assert sorted(map(tuple, seen)) == sorted(tuple(x) for x in texts)


def test_rules_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = judged.join(labels, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_votes_on_odd_rows(spark, docs):
    assert judge_documents(docs).where("kept").count() == 0
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_equals_all_pairs(spark):
    r = random.Random(4)
    vectors = {i: [r.choice([-1.0, -0.5, 0.0, 0.25, 1.0]) for _ in range(8)] for i in range(300)}
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = {(x.query_id, x.rank): (x.vec_id, x.score) for x in top_k(table, F.col("vec_id") % 50 == 0, range_rows=70, pack_rows=3).collect()}
    want = {}
    for q in range(0, 300, 50):
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(scores[:5], 1)}
    assert got == want


def test_only_the_longest_version_of_a_chat_stays(spark):
    """Invented chats: 2 begins 1, 3 equals 1, 4 differs in its first turn, 5 has odd rows."""
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes <|end|>"), (1, 2, "user", "bye")]
    rows = turns + [(2, *t[1:]) for t in turns[:2]] + [(3, *t[1:]) for t in turns] + [(4, 0, "user", "ho"), (5, None, None, None), (5, None, None, None)]
    got = {r.conv_id: r.text for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got.keys() == {1, 4, 5}
    assert got[1] == "<|user|>\nhi<|end|>\n<|assistant|>\nyes < |end|><|end|>\n<|user|>\nbye<|end|>\n"
    assert got[5] == "<|unknown|>\n<|end|>\n"


def test_gradients_follow_the_loss():
    counts = np.arange(1, 2 * CLASSES + 1)
    weights = {k: v.astype(np.float64) for k, v in new_weights(counts).items()}
    random = np.random.default_rng(3)
    weights["word"] += random.normal(0, 0.5, weights["word"].shape)
    weights["class"] += random.normal(0, 0.5, weights["class"].shape)
    given, words = random.integers(0, len(counts), (2, 6, 3))
    real, state = np.ones((6, 3), bool), np.zeros((3, HIDDEN))
    real[4:, 1] = False

    def loss() -> float:
        states, now = [], state
        for x in given:
            now = step(weights, x, now)[0]
            states.append(now)
        mask = real.ravel()
        return -predict(weights, np.concatenate(states)[mask], words.ravel()[mask])[0].mean()

    gradient, _ = learn_window(weights, given, words, real, state)
    for name, values in weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), values.shape)
        kept, sides = values[at], []
        for moved in (1e-4, -1e-4):
            values[at] = kept + moved
            sides.append(loss())
        values[at] = kept
        assert abs((sides[0] - sides[1]) / 2e-4 - gradient[name][at]) < 1e-4, name
