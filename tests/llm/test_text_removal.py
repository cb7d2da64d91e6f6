"""Passage removal and near duplicates equal brute force on small invented texts with odd rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_one_of_each
from footfall.llm import suffix_merge
from footfall.llm.jaccard_join import SET, _pairer, candidate_pairs, near_duplicate_groups
from footfall.llm.substring_dedup import remove_repeated_passages
from footfall.llm.suffix_merge import remove_all_repeats, remove_later_repeats

SCHEMA = "doc_id long, text string, n_words string, bucket string, places int"


@pytest.fixture(scope="module")
def texts():
    """Invented: random words, shared passages, near copies, a text that repeats itself, empty and null ones."""
    r = random.Random(3)
    words = [f"{a}{b}é" for a in "abcdefghij" for b in "klmnopqrst"]
    shared = [r.choices(words, k=60) for _ in range(4)]
    docs = []
    for i in range(60):
        text = r.choices(words, k=r.choice([0, 1, 3, 19, 20, 150]))
        if i % 3 == 0:
            at = r.randrange(len(text) + 1)
            text = text[:at] + shared[i % 4][r.randrange(20) :] + text[at:]
        docs.append(" ".join(text))
    for i in range(0, 60, 5):
        near = docs[i].split()
        if near:
            near[len(near) // 2] = "Other"
        docs.append(" ".join(near))
    return dict(enumerate([*docs, "De la " * 150, "x" * 700, "", None, "\n\t ", docs[7]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table whose other columns have names that the operators use too."""
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in texts.items()], SCHEMA).repartition(5)


def test_passages_that_start_earlier_go(docs, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    assert got == want


def test_first_occurrence_of_repeated_bytes_stays(docs, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 199):
            if data[k : k + 200] in seen:
                gone[k : k + 200] = b"\1" * 200
            seen.add(data[k : k + 200])
        want[i] = (sum(gone), hashlib.sha256(bytes(b for b, x in zip(data, gone, strict=True) if not x)).hexdigest())
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in remove_later_repeats(docs).collect()} == want


def test_merged_shards_know_all_repeats(monkeypatch):
    """Invented texts over two letters, of which each shard holds a few."""
    monkeypatch.setattr(suffix_merge, "SHARD", 700)
    r = random.Random(5)
    parts = [bytes(r.choices(b"ab", k=260)) for _ in range(6)]
    texts = list({b"".join(r.choices(parts, k=r.randrange(1, 4)))[r.randrange(60) :] for _ in range(30)})
    number, offsets = suffix_merge.repeated_starts(texts, np.ones(len(texts), np.int64))
    groups = {}
    for text, start in zip(texts, offsets, strict=False):
        for k in range(len(text)):
            if k + 200 <= len(text):
                groups.setdefault(text[k : k + 200], []).append(number[start + k])
            else:
                assert number[start + k] == -1
    shared = [g for g in groups.values() if len(g) > 1]
    assert all(g == [-1] for g in groups.values() if len(g) == 1)
    assert all(len(set(g)) == 1 and g[0] >= 0 for g in shared) and len({g[0] for g in shared}) == len(shared) > 100


def test_all_repeated_bytes_go(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    want = {}
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if times[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(b for b, x in zip(text, gone, strict=True) if not x)
        want[i] = (len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_all_repeats(docs).collect()}
    assert got == want


@pytest.mark.parametrize(("length", "share", "large"), [(3, 90, 10_000), (5, 80, 10_000), (1, 80, 6)])
def test_near_duplicates_equal_all_pairs(docs, texts, length, share, large):
    sets = {}
    for i, text in texts.items():
        w = (text or "").replace("O", "o").replace("D", "d").split()
        sets[i] = set(zip(*(w[k:] for k in range(length)), strict=False)) if len(w) >= length else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= share * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, length, share, large=large).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("length", "share"), [(3, 90), (5, 80)])
def test_unrelated_texts_are_not_compared(spark, length, share):
    """Invented: texts of 12 to 60 random words, and one near copy."""
    r = random.Random(6)
    rows = [" ".join(str(r.randrange(10**6)) for _ in range(r.randrange(12, 60))) for _ in range(3000)]
    rows.append(max(rows, key=len) + " more")
    assert candidate_pairs(spark.createDataFrame([(t,) for t in rows], "text string"), length, share).count() == 1


@pytest.mark.parametrize(("length", "share"), [(3, 90), (5, 80)])
def test_texts_of_common_phrases_form_no_region(spark, length, share):
    """Invented: texts over 60 words, so that every run of three words is in several of them, and copies of one."""
    r = random.Random(8)
    rows = [" ".join(r.choices([f"w{i}" for i in range(60)], k=300)) for _ in range(1500)]
    rows += [f"{rows[0]} more {i}" for i in range(40)]
    pairs = candidate_pairs(spark.createDataFrame([(t,) for t in rows], "text string"), length, share).collect()
    assert len({x for p in pairs for x in p}) == 41


def test_near_copies_that_share_many_shingles_get_one_link_each():
    """Invented: 60 alike sets; each shingle is in ten that follow one another."""
    sets = np.zeros(60, SET)
    sets["node"], sets["size"] = np.arange(60), 300
    keys, owners = np.repeat(np.arange(51, dtype="<u8"), 10), (np.arange(51)[:, None] + np.arange(10)).ravel().astype("<u4")
    links = _pairer(90)(pa.table({"keys": [keys.tobytes()], "owners": [owners.tobytes()], "sets": [sets.tobytes()]}))
    assert links.to_pylist() == [{"src": 0, "dst": k} for k in range(1, 60)]


def test_pipeline_drops_copies_with_a_fifth_more_text(spark):
    """Invented texts: 2 is 1 with 18 % more words, 3 is 1 with half as many more."""
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[:n]), "x", None, 1) for i, n in ((1, 200), (2, 236), (3, 300))]
    assert sorted(r.doc_id for r in keep_one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "").collect()) == [1, 3]


@pytest.mark.parametrize("job", [remove_repeated_passages, remove_all_repeats, near_duplicate_groups])
def test_empty_table_and_rows_without_id(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame([(None, "a b c", "x", None, 1), (None, None, "x", None, 1), (1, "a b c", "x", None, 1), (1, "a b c", "x", None, 1)], SCHEMA)
    assert job(odd).count() == 4


def test_rows_repeated_or_without_id_keep_their_own_words(spark):
    """Invented texts: one three times under one id, two different ones and a copied one without an id."""
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(60)) for c in "abcd")
    rows = [(1, one), (1, one), (1, one), (None, two), (None, three), (None, four), (None, four), (9, four)]
    table = spark.createDataFrame([(*r, "x", None, 1) for r in rows], SCHEMA).coalesce(1)
    left = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(table).collect())
    assert left == [(0, 0)] * 4 + [(1, 0)] * 3 + [(9, 60)]
    sizes = {t: len(t) for t in (one, two, three, four)}
    gone = sorted((r.doc_id or 0, r.n_removed) for r in remove_all_repeats(table).collect())
    assert gone == sorted([(1, sizes[one])] * 3 + [(0, 0), (0, 0)] + [(0, sizes[four])] * 2 + [(9, sizes[four])])
