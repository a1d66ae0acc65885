"""Operators that look at many documents together, against brute force, and the pipeline."""

import random
import re
import time

import numpy as np
import pandas as pd

import corpus_pipeline
from cinemart.llm import main_text, mixing, near_duplicates, queries
from cinemart.llm.components import connected_components
from tests.conftest import data_dir
from tests.llm.test_text_operators import ODD_TEXTS, by_id, frame


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or ""))
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts, percent):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


def test_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(8)
    texts = []
    for size in (3, 8, 12, 40, 40, 120, 300):
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(25):  # each an edit of the one before, so far ones are linked only through others
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(size)] = f"w{rng.randrange(5000)}"
    texts += [texts[3].upper(), texts[3] + " \n"] + [t for t in ODD_TEXTS if not t or len(t) < 4000]
    got = by_id(near_duplicates.duplicate_groups(frame(spark, texts)))
    groups, sizes = brute_groups(texts, 85)
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert all(got[i].kept == (groups[i] == i) for i in range(len(texts)))


def edits(rng, words, places):
    """The words with new ones at some places that are far enough apart to share no run of five."""
    words = list(words)
    for place in rng.sample(range(0, len(words) - 5, 5), places):
        words[place + 2] = f"new{rng.randrange(10**9)}"
    return words


def test_edits_linked_only_through_their_base_are_found_in_a_large_band(spark, monkeypatch):
    """Bands of more than a few documents are dealt in parts, where most edits never meet the base."""
    monkeypatch.setattr(near_duplicates, "GROUP", 8)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(204)]
    texts = [" ".join(base)] + [" ".join(edits(rng, base, 3)) for _ in range(300)]  # 0.86 like it, about 0.74 like each other
    groups, _ = brute_groups(texts, 85)
    assert set(groups) == {0}
    got = by_id(near_duplicates.duplicate_groups(frame(spark, texts)))
    assert [got[i].component_id for i in range(len(texts))] == groups


def test_bands_with_pairs_left_are_settled_when_a_turn_links_nothing(spark, monkeypatch):
    """As with long documents whose likeliest pairs, by their samples, all prove too different."""

    def only_names_open_bands(least, forests):
        def run(batches):
            for batch in batches:
                yield pd.DataFrame({"a": None, "b": None, "band": batch["band"].unique()}).astype("Int64")

        return run

    monkeypatch.setattr(near_duplicates, "_pairs_of_groups", only_names_open_bands)
    rng = random.Random(12)
    texts = []
    for k in range(5):
        base = [f"w{k}-{i}" for i in range(204)]
        texts += [" ".join(edits(rng, base, places)) for places in (0, 2, 3, 12)]
    groups, _ = brute_groups(texts, 85)
    assert len(set(groups)) == 10
    got = by_id(near_duplicates.duplicate_groups(frame(spark, texts)))
    assert [got[i].component_id for i in range(len(texts))] == groups


def test_sampled_likeness_is_exact_for_short_sets_and_close_for_long_ones():
    rng = np.random.default_rng(4)

    def edited(values, share):
        """The set with a share of its hashes replaced."""
        fresh = rng.integers(1 << 32, size=int(len(values) * share), dtype=np.uint32)
        return np.unique(np.concatenate([values[rng.permutation(len(values))[len(fresh) :]], fresh]))

    short, long = (np.unique(rng.integers(1 << 32, size=n, dtype=np.uint32)) for n in (200, 50_000))
    for base, shares in ((short, (0, 0.03, 0.07, 0.1, 0.5)), (long, (0, 0.02, 0.04, 0.3))):
        sets = [edited(base, share) for share in shares]
        sizes = np.array([len(s) for s in sets])
        got = near_duplicates.sampled_likeness([s[: near_duplicates.SAMPLE] for s in sets], sizes, 0.85)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                common = len(np.intersect1d(a, b))
                alike = common / (len(a) + len(b) - common)
                if base is short:
                    assert abs(got[i, j] - (alike if alike >= 0.85 else 0)) < 1e-9
                else:
                    assert abs(got[i, j] - alike) < 0.04 if alike >= 0.85 else got[i, j] == 0


def test_duplicates_of_odd_tables(spark):
    rows = [(None, "a b c"), (2, "a b c"), (2, "a b c"), (5, "a b c"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS kept")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 2, 2, 6]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 10 for i in range(10, 61)) and all(got[i] == 100 for i in range(100, 150))


def brute_targets(sizes, weights):
    total, full = sum(sizes), set()
    while True:
        left = total - sum(3 * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [3 * s if i in full else left * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        above = {i for i, t in enumerate(targets) if t > 3 * sizes[i]}
        if not above:
            return targets
        full |= above


def test_targets_and_copies(spark):
    counts = {None: 40, "B": 5, "a": 900, "é": 300, "z": 20}
    sources = [s for s, n in counts.items() for _ in range(n)]
    docs = frame(spark, ["one two three"] * len(sources), source=sources)
    got = mixing.with_copies(docs).collect()
    order = ["B", "a", "z", "é", None]
    wanted = dict(zip(order, brute_targets([3 * counts[s] for s in order], [1, 2, 3, 1, 2])))
    taken = dict.fromkeys(order, 0)
    for r in got:
        assert abs(r.target - wanted[r.source]) < 1e-6 and r.copies <= 3 and r.source_size == 3 * counts[r.source]
        taken[r.source] += r.copies * r["size"]
    assert all(abs(taken[s] - wanted[s]) <= max(6, 0.03 * wanted[s]) for s in order)
    mixed = mixing.mix(docs.selectExpr("*", "'own' AS size"))
    assert mixed.count() == sum(r.copies for r in got) and {r["size"] for r in mixed.collect()} == {"own"}
    assert mixing.mix(docs.limit(0)).count() == 0 and mixing.with_copies(frame(spark, [None, ""], source=["x", None])).count() == 2


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><div><ul><li><a>Start</a><li>Shop</ul></div>
<div class="ad">Buy {n}</div><div><h1>Title &amp; {n}</h1><p><b>First  {n}<br>line<p>Second &lt;{n}&gt;</div>
<div id="user-comments"><p>I like {n}</div><form>Mail</form><div>All rights reserved</div>"""


def test_template_and_marked_blocks_are_left_out(spark):
    """The menu and the last line are plain blocks that only their sameness gives away."""
    rows = [(i, f"http://host.example/{i}", PAGE.format(n=f"n{i}")) for i in range(20)]
    rows += [(20, None, None), (21, "http://other.example", "<p>only  one"), (22, "x", ""), (23, "http://deep.example", "<div>" * 3000 + "low")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text")
    got = {r.page_id: r for r in main_text.with_main_text(pages).collect()}
    for i in range(20):
        assert got[i].text == f"Title & n{i}\nFirst n{i} line\nSecond <n{i}>"
        assert got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (20, 21, 22, 23)] == ["", "only one", "", "low"]
    assert main_text.with_main_text(pages.limit(0)).count() == 0


def site(page, count=12):
    """Pages of one host that differ in what ``{n}`` stands for."""
    return [page.format(n=f"number {i}") for i in range(count)]


def texts_of(spark, pages):
    rows = [(i, f"http://host.example/{i}", page) for i, page in enumerate(pages)]
    found = main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_articles_keep_all_their_parts(spark):
    """Headings that recur on every page, and classes that only look like those of notices."""
    recipe = ("<ul><li>Home<li>About</ul><article><h1>Cake {n}</h1><h2>Ingredients</h2><p>Flour {n}</p><h2>Steps</h2><p>Bake {n}</p>"
              '<section class="discussion"><p>Results {n}</p></section><p class="notice-period">Notice {n}</p>'
              '<div class="comments">Yum {n}</div></article><p>All rights reserved</p>')
    want = [f"Cake {n}\nIngredients\nFlour {n}\nSteps\nBake {n}\nResults {n}\nNotice {n}" for n in (f"number {i}" for i in range(12))]
    assert texts_of(spark, site(recipe)) == want
    story = "<div><p>" + "A long story of {n}. " * 9 + "</p></div><article><p>More to read {n}</p></article>"
    assert all(text.startswith("A long story") for text in texts_of(spark, site(story, 3)))


def test_long_pages_are_matched_in_little_time():
    rng = np.random.default_rng(2)
    tags = [np.where(rng.random(20_000) < 0.01, "h2", "p") for _ in range(2)]
    pages = ["".join(f"<{tag}>{i}</{tag}>" for i, tag in enumerate(page)) for page in tags]
    a, b = map(main_text.content, pages)
    start = time.process_time()
    pairs = main_text.match_trees(a, b)
    assert time.process_time() - start < 10
    assert len(pairs) > 10_000 and all(x.tag == y.tag for x, y in pairs)


def test_pipeline_stages_keep_columns_and_take_effect(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    result = corpus_pipeline.run(spark, root)
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "encoding"
    assert set(result.columns) == (set(docs.columns) - {"text"}) | {"ids", "n_tokens"}
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    kept = {r.doc_id for r in queries.duplicate_groups(spark, root).where("kept").collect()}
    assert len({r.doc_id for r in result.collect()} - kept) <= 2
