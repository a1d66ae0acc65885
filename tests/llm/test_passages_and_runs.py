"""Rearranged documents, repeated passages and periodic runs, against plain versions of the same rules."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinemart.llm import fill_middle, queries
from cinemart.llm.fill_middle import with_middle_last
from cinemart.llm.hashing import word_hashes
from cinemart.llm.periodic_runs import periodic_runs, with_runs_collapsed
from cinemart.llm.repeated_passages import with_repeats_removed
from tests.conftest import data_dir

ODD_TEXTS = [
    None, "", " ", "\n", "a", "Ab1", "abc def", "x" * 5000, "é", "aé b中文zz🎉k", "@[`{AZaz", "one <P> two", "<M>", "<<P", "1234567",
    "12345678", "a\x00b\x1c\x85c d", "same text", "same text", "ab12 " * 4000,
]


def middle_last(doc_id, text):
    """The rules of rearrangement, unit by unit."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_last_and_back(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("aZ 1é中🎉<>PSM") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    rows = [(i if i else None, text, "x", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, draws int")
    back = fill_middle.restored(F.col("output"), F.col("form"))
    done = with_middle_last(docs).withColumn("back", back).collect()
    assert {r.form for r in done} == {"psm", "spm", "plain"}
    for r in done:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == middle_last(r.doc_id, r.text)
        assert r.back == (r.text or "") and r.draws == 7
    assert with_middle_last(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        with_middle_last(docs, marks=("<P>", "<P<", "<M>"))


def test_query_of_rearranged_documents(spark):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    folder = data_dir("odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.middles_moved_last(spark, folder).collect():
        *measures, output = middle_last(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == measures
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(texts[r.doc_id] or ""))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def passages_kept(docs):
    """Words left of each (id, text) when every window of 20 words is looked up among all earlier ones."""
    seen, kept = set(), {}
    for doc_id, text in sorted(docs):
        words, gone = words_of(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept[doc_id] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return kept


def spliced_texts(count, seed):
    """Texts over small and large vocabularies that take over parts of earlier ones."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        vocabulary = rng.choice([1, 2, 3, 50, 5000])
        words = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3) if texts else 0):
            other = rng.choice(texts)
            a, at = rng.randint(0, len(other)), rng.randint(0, len(words))
            words[at:at] = other[a : rng.randint(a, len(other))]
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_passages_stay_where_they_stand_first(spark):
    docs = [(3 * i + 10**12 * (i % 7), text) for i, text in enumerate(spliced_texts(500, seed=2))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("node", F.lit("own")).repartition(5)
    done = with_repeats_removed(frame).collect()
    want = passages_kept(docs)
    assert {r.doc_id: r.kept for r in done} == want and len(done) == len(docs)
    assert sum(r.n_removed for r in done) > 5000
    assert all(r.n_words - r.n_removed == len(words_of(r.kept)) and r.node == "own" for r in done)


def test_passages_of_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(None, passage), (None, None), (1, ""), (2, passage), (2, passage), (2, passage + " end"), (3, "Start " + passage)]
    done = with_repeats_removed(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in done.collect())
    assert got == [(1, 0, 0), (2, 30, 0), (2, 30, 0), (2, 31, 0), (3, 31, 30), (99, 0, 0), (99, 30, 30)]
    assert with_repeats_removed(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def runs_of(words):
    """Runs found by trying every period, longest stretches first met with their smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_those_of_all_periods():
    rng = random.Random(4)
    for _ in range(1500):
        n, vocabulary = rng.randint(0, 300), rng.choice([1, 2, 3, 5, 500])
        words = [str(rng.randrange(vocabulary)) for _ in range(n)]
        for _ in range(rng.randint(0, 3) if n > 8 else 0):
            a, end = sorted((rng.randrange(n - 5), rng.randint(0, n)))
            period = 1 + rng.randrange(max(1, (n - a) // 3))
            words[a:end] = [words[a + i % period] for i in range(end - a)]
        assert periodic_runs(word_hashes(" ".join(words), fold_case=False)) == runs_of(words)
    assert periodic_runs(np.zeros(300_000, np.uint64)) == [(0, 300_000, 1)]


def test_runs_collapse_to_one_period(spark):
    rows = [(1, "go x y x y x y x y end"), (2, None), (2, "a a a a a"), (None, "A a A a A a A a\n"), (4, "n " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(0)).withColumn("n", F.lit(1))
    done = with_runs_collapsed(docs)
    got = [([tuple(run) for run in r.runs], r.collapsed, r.n) for r in done.collect()]
    assert got == [([(1, 8, 2)], "go x y end", 1), ([], "", 1), ([], "a a a a a", 1), ([(0, 8, 2)], "A a", 1), ([(0, 9, 1)], "n", 1)]
    assert with_runs_collapsed(docs.limit(0)).count() == 0
    report = queries.collapsed_runs(docs).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in report[:2]] == [
        (1, 1, 8, 2, 4000), (0, None, None, None, None)]
    assert report[0].runs_sha256 == hashlib.sha256(b"1,8,2\n").hexdigest()
    assert report[1].runs_sha256 == report[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
