"""Operators on single texts, against the tokenizer libraries, brute force and held-out labels."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tiktoken

from cinemart.llm import byte_bpe, fingerprints, language_models, quality_rules, queries, token_counts, toxicity
from cinemart.llm.hashing import word_hashes
from tests.conftest import data_dir

ODD_TEXTS = [
    None, "", " ", "\n", "a", "a ", " a  b ", "x" * 5000, "ab " * 3000, " " * 300, "don't we'll", "中文 文本", "é é ﬁ ² ½",
    "<s> </s> <|endoftext|>", "a\x00b\x1c\x85c d", "line\n\n line\r\n\tend", "▁a▁ b▁", "🎉👍 ok", "same text", "same text",
]


def random_texts(n=1500, seed=5):
    """Made-up strings of characters that tokenizers treat in different ways."""
    rng = random.Random(seed)
    parts = list("abe the  \n\t.,'s é中²\x00\x1c▁ﬁ🎉<>0") + ["</s>", "'ll", "   ", "word", " The"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def frame(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)])).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_equal_the_library():
    model = queries.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t or "" for t in ODD_TEXTS] + random_texts()
    counter = token_counts.TokenCounter(model)
    assert counter.splits and len(counter.whole) > 10_000
    counter.REMEMBERED = len(counter.whole) + 50  # forgets often
    assert counter.count(texts) == [len(ids) for ids in library.encode(texts)]


def test_token_count_columns(spark):
    docs = frame(spark, ODD_TEXTS, n_tokens=["own"] * len(ODD_TEXTS))
    model = queries.tokenizer_file("piece_bpe_32k.model")
    got = by_id(token_counts.with_token_counts(docs, model, max_tokens=2000))
    assert (got[0].n_bytes, got[0].n_tokens, got[0].over_limit) == (0, 0, False)
    assert got[8].over_limit and not got[9].over_limit and len(got) == len(ODD_TEXTS)
    assert token_counts.with_token_counts(docs.limit(0), model).count() == 0


def test_bpe_equals_the_library_and_round_trips():
    ranks = byte_bpe.parse_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.ByteBpe(ranks)
    codec.PIECES = codec.WORDS = 200  # forgets often
    for text in [t or "" for t in ODD_TEXTS] + random_texts():
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("size", [1, 2, 3, 256, 1024, 3000, 4096, 65536])
def test_perfect_hash_has_a_slot_per_key(size):
    keys = [str(i).encode() for i in range(size)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.find(k) for k in keys) == list(range(size))
    assert table.find(b"other") == -1


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = sum(1 for i, line in enumerate(lines) if line.strip(" \t\n\v\f\r") and line in lines[:i])
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, again, len(repeated)


def test_quality_measures_equal_brute_force():
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a ", "b ", "c\n", "#", "\n", " \n"]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    for text in [t for t in ODD_TEXTS if not t or len(t) < 400] + texts:
        assert quality_rules.measure(text) == brute_measures(text)


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    texts = [good] * 31 + ["short"] * 300
    hosts = ["fine"] * 30 + ["bad"] * 301
    got = by_id(quality_rules.with_quality_verdict(frame(spark, texts, source=hosts)))
    assert all(got[i].kept for i in range(30))
    assert not got[30].base_failed and not got[30].kept
    alone = quality_rules.with_quality_verdict(frame(spark, [good, None, ""], source=[None, None, "x"]))
    assert [r.kept for r in alone.orderBy("doc_id").collect()] == [True, False, False]
    assert quality_rules.with_quality_verdict(frame(spark, [None], source=["x"]).limit(0)).count() == 0


def test_prior_weight_follows_the_spread_of_hosts():
    alike = quality_rules.beta_prior(10, 1000, 100, 100_000.0, 10.0)
    apart = quality_rules.beta_prior(10, 1000, 100, 100_000.0, 100.0)
    assert alike[0] == apart[0] == 0.1 and alike[1] > 1000 and apart[1] == 1.0
    assert quality_rules.beta_prior(0, 0, 0, 0.0, 0.0)[0] == 0.0


def test_edited_fingerprints(spark):
    rng = random.Random(4)
    words = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(200)) for _ in range(300)]
    texts = [*words, *ODD_TEXTS]
    got = by_id(fingerprints.compare_with_edits(frame(spark, texts)))
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + (texts[(i + 1) % len(texts)] or "")[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(text) and 0 <= got[i].near_next <= 1
    assert all(got[i].near_edited > 0.4 > got[i].near_next for i in range(299))
    assert got[len(texts) - 2].fingerprint == got[len(texts) - 1].fingerprint != ""
    assert fingerprints.compare_with_edits(frame(spark, [None]).limit(0)).count() == 0


def test_fingerprints_of_mixed_scripts_survive_an_edit(spark):
    rng = random.Random(6)
    english = " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) + rng.choice("xyz") for _ in range(100))
    chinese = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(560))
    texts = [chinese + english, english, english + chinese, chinese, english]
    got = by_id(fingerprints.compare_with_edits(frame(spark, texts)))
    assert all(got[i].near_edited > 0.5 for i in (0, 2))


def test_fingerprint_of_rows_without_or_with_equal_ids(spark):
    rows = [(None, "a b c d e f"), (1, "x y z"), (1, "x y z"), (7, None)]
    got = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 4 and sorted(r.near_next for r in got if r.doc_id == 1) == [0.0, 1.0]


def test_word_hashes_depend_on_the_word_alone():
    a, b = word_hashes("One two\tONE  thrée"), word_hashes("\n thrée one")
    assert a[0] == a[2] == b[1] and a[3] == b[0] and len(set(a)) == 3 and len(word_hashes(None)) == 0


def brute_losses(texts, chosen):
    """Mean loss of each text under a bigram model of the chosen texts, with a dictionary entry per word and pair."""
    split = [[w.lower() for w in (t or "").split()] for t in texts]
    words = Counter(w for i in chosen for w in split[i])
    pairs = Counter(p for i in chosen for p in zip(split[i], split[i][1:]))
    total = sum(words.values()) + 0.5 * len({w for s in split for w in s})
    single = {w: (words[w] + 0.5) / total for s in split for w in s}
    losses = []
    for s in split:
        chances = [single[w] for w in s[:1]]
        chances += [(pairs[a, b] + 2 * single[b]) / (words[a] + 2) for a, b in zip(s, s[1:])]
        losses.append(-sum(map(math.log, chances)) / max(len(s), 1))
    return losses


def test_loss_difference_prefers_the_target(spark):
    ours = ["the cat sat on the mat " * 5] * 30
    others = ["mat on cat the sat the " * 5] * 30  # the same words in another order
    docs = frame(spark, ours + others + [None, "", "unseen"])
    got = by_id(language_models.with_loss_difference(docs, docs.where("doc_id < 30")))
    assert got[0].loss_difference < -0.1 < 0.5 < got[40].loss_difference
    assert got[60].loss_difference == got[61].loss_difference == 0.0 and got[62].n_words == 1
    # the one word of the last text was counted among all 60 * 30 + 1 words, of 6 different ones
    assert abs(got[62].background_loss + math.log(1.5 / (60 * 30 + 1 + 3))) < 1e-9


def test_losses_count_each_word_and_pair_by_itself(spark, monkeypatch):
    """With far more different words than any table of fixed size would keep apart, over several chunks."""
    monkeypatch.setattr(language_models, "CHUNK_BYTES", 1 << 20)
    rng = random.Random(9)
    texts = [" ".join(f"w{int(600_000 * rng.random() ** 1.5)}" for _ in range(2000)) for _ in range(400)]
    texts += ["Common words " * 50] * 40 + [None, "", "once"]
    docs = frame(spark, texts, n_words=["own"] * len(texts), other=["kept"] * len(texts))
    result = language_models.with_loss_difference(docs, docs.where("doc_id % 3 = 0"))
    got = by_id(result)
    assert len(got) == len(texts) and {r.other for r in got.values()} == {"kept"}
    target, every = brute_losses(texts, range(0, len(texts), 3)), brute_losses(texts, range(len(texts)))
    for i, text in enumerate(texts):
        assert got[i].n_words == len((text or "").split())
        assert abs(got[i].target_loss - target[i]) < 1e-9 and abs(got[i].background_loss - every[i]) < 1e-9
    assert language_models.with_loss_difference(docs.limit(0), docs).count() == 0


def labels_of(spark, column):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet")).collect()
    return {r["doc_id"]: r[column] for r in rows}


@pytest.mark.parametrize(("query", "column", "least"), [("quality_scores", "quality", 0.98), ("toxicity_scores", "toxic", 0.95)])
def test_held_out_accuracy(spark, query, column, least):
    truth = labels_of(spark, column)
    rows = getattr(queries, query)(spark, data_dir("sf0.1")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > least


def test_rare_words_make_a_text_toxic(spark):
    """400 made-up insults, each in a few texts only: far more n-grams than are trusted one by one."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(8))
    plain, insults = [word() for _ in range(2000)], [word() for _ in range(400)]
    text = lambda *more: " ".join(rng.sample([*rng.choices(plain, k=30), *more], 30 + len(more)))
    docs = frame(spark, [text(insults[i % 400]) if i % 2 else text() for i in range(8000)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    model = toxicity.fit_toxicity_model(docs, labels)
    odd = [insults[i] for i in range(1, 400, 2)]
    assert sum(model.score(text(w)) > 0.5 for w in odd) > 190
    assert sum(model.score(text()) > 0.5 for _ in range(200)) < 10


def test_toxicity_of_odd_rows(spark):
    docs = frame(spark, ODD_TEXTS, score=["own"] * len(ODD_TEXTS))
    none = docs.selectExpr("doc_id", "1 AS toxic").limit(0)
    for labels in (none, docs.selectExpr("doc_id", "1 AS toxic"), docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")):
        model = toxicity.fit_toxicity_model(docs, labels)
        got = by_id(toxicity.with_toxicity_score(docs, model))
        assert len(got) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got.values())
        assert got[len(ODD_TEXTS) - 1].score == got[len(ODD_TEXTS) - 2].score
    assert toxicity.with_toxicity_score(docs.limit(0), model).count() == 0
