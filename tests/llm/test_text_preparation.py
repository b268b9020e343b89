"""Text preparation operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import encode
from gatehouse.llm.bpe import TokenAutomaton, decoded, encoded
from gatehouse.llm.credentials import Automaton, known_spans, secrets
from gatehouse.llm.embeddings import Cells, near_vectors
from gatehouse.llm.exact import exact_copies, without_exact_copies
from gatehouse.llm.extraction import main_text
from gatehouse.llm.mixing import mixed_documents, targets, training_order
from gatehouse.llm.passages import repeated_passages
from gatehouse.llm.simhash import fingerprint, near_copies, without_near_copies
from gatehouse.llm.store import in_stored_order, stored
from gatehouse.llm.toxicity import fit, scored, trained
from gatehouse.llm.urls import judged

SCHEMA = "doc_id long, text string, source string, value int, words string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, nulls, a long text and repeated rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 90))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=33))
    texts += [f"{draw.choice(words)} {passage} {i}" for i in range(5)] + texts[:8] + [texts[0]] * 6
    texts += [None, "", "", " \t\n", " ".join(draw.choices(words, k=9000)), passage + " " + passage]
    out = [(i, t, draw.choice(["a", "b", None]), i % 3, "x") for i, t in enumerate(texts)]
    return [*out, (None, "no id", "a", 1, "x"), out[5], out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies(docs, rows):
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(-1 if doc_id is None else doc_id)
    found = exact_copies(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[r.text_sha256]
        assert (r.group_size, -1 if r.keep_id is None else r.keep_id) == (len(ids), max(ids))
    left = without_exact_copies(docs)
    assert left.columns == docs.columns and sorted(r.text or "" for r in left.collect()) == sorted(groups)


def test_near_copies_link_all_close_fingerprints(docs, rows):
    ids = [r[0] for r in rows if r[0] is not None]
    fps = np.array([fingerprint((r[1] or "").encode()) for r in rows if r[0] is not None]).view(np.uint64)
    low = list(ids)
    for _ in ids:  # spread the smallest id over direct links until nothing moves
        new = [min(low[j] for j in range(len(ids)) if (int(fps[i]) ^ int(fps[j])).bit_count() <= 3) for i in range(len(ids))]
        if new == low:
            break
        low = new
    found = {r.doc_id: r.component_id for r in near_copies(docs).collect() if r.doc_id is not None}
    assert found == dict(zip(ids, low, strict=True))


def test_near_copies_leave_by_row(spark):
    draw = random.Random(5)
    a, b, c, d = (" ".join(f"word{draw.randrange(999)}" for _ in range(300)) for _ in range(4))
    near = {t: next(x for n in range(999) if 0 < (int(fingerprint(t.encode())) ^ int(fingerprint((x := f"{t} {n}").encode()))).bit_count() <= 3)
            for t in (a, d)}
    table = [(1, a), (None, near[a]), (None, b), (2, c), (2, near[a]), (None, d), (None, near[d]), (3, b[::-1]), (3, b[::-1])]
    left = without_near_copies(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert len(left) == 5 and {(1, a), (None, b), (2, c), (3, b[::-1])} < set(map(tuple, left))
    assert {r.text for r in left} & {d, near[d]}


def test_repeated_passages(docs, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted({r[:2] for r in rows}, key=lambda r: -1 if r[0] is None else r[0]):
        words = (text or "").split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            run = tuple(words[s:s + 20])
            if run in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(run)
        expected[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = repeated_passages(docs, shard_bytes=20_000).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found} == expected


def test_repeated_rows_keep_their_passages(spark):
    text = " ".join(f"word{i}" for i in range(60))
    table = [(1, text), (1, text), (None, text[::-1]), (None, text[::-1]), (2, "x " + text)]
    found = repeated_passages(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 60, 0), (0, 60, 0), (1, 60, 0), (1, 60, 0), (2, 61, 60)]


def test_mix_reaches_targets_and_keeps_columns(docs, rows):
    found = mixed_documents(docs).toPandas()
    assert len(found) == len(rows) and (found.taken <= 2 * found["size"]).all()
    for _, part in found.groupby("source", dropna=False):
        assert part["size"].sum() == part.source_size.iloc[0]
        assert abs(part.taken.sum() - part.target.iloc[0]) <= part["size"].max()
    order = training_order(docs)
    assert order.columns == docs.columns and order.count() == found.positions.map(len).sum()


def test_encoded_mix_keeps_the_training_order(spark):
    table = [(i, f"text {i} " + "word " * (i * 37 % 50), "abc"[i % 3], "en") for i in range(300)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string, lang string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mix = stored(training_order(docs), "test-mix")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(mix.inputFiles()) > 1
    found = sorted((r.position, r.doc_id) for r in encode(spark, mix, "").collect())
    assert [p for p, _ in found] == list(range(len(found)))
    due = {r.doc_id: iter(r.positions) for r in mixed_documents(docs).collect()}
    times = [next(due[doc_id]) for _, doc_id in found]
    assert times == sorted(times) and times[0] < 0.1 and times[-1] > 0.9


def test_automaton_equals_applying_merges_in_order():
    draw = random.Random(1)
    for _ in range(40):
        labels, merges = {b"a": 0, b"b": 1, b"c": 2}, []
        for _ in range(12):
            (x, u), (y, v) = draw.choice(list(labels.items())), draw.choice(list(labels.items()))
            if x + y not in labels:
                labels[x + y] = len(labels)
                merges.append((u, v, labels[x + y]))
        automaton = TokenAutomaton(labels, merges)
        for _ in range(40):
            word = bytes(draw.choices(b"abc", k=draw.randrange(12)))
            tokens = [labels[bytes([c])] for c in word]
            for u, v, w in merges:
                i = 0
                while i < len(tokens) - 1:
                    if tokens[i:i + 2] == [u, v]:
                        tokens[i:i + 2] = [w]
                    i += 1
            assert automaton.path(word) == tokens


def test_encoding_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = decoded(encoded(docs, path), path).collect()
    assert sorted(r.decoded for r in found) == sorted(r[1] or "" for r in rows)


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 16))
    near = np.concatenate([base, base[:20] + draw.normal(size=(20, 16)) * 0.1, base[:5]])
    table = [(i, v.tolist()) for i, v in enumerate(near)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>"), border=1.0).collect()}
    assert [found[i].n_links for i in range(len(near))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903)) and not found[80].kept


def test_near_vectors_of_several_lengths(spark):
    draw = np.random.default_rng(4)
    table = [draw.normal(size=n).astype(np.float32).tolist() for n in [16] * 300 + [5] * 40 + [3] * 6 + [1, 1, 2, 7]]
    table += [(np.array(v) * 2).tolist() for v in table[::3]]
    unit = [np.array(v) / np.linalg.norm(v) for v in table]
    want = [sum(len(u) == len(v) and u @ v >= 0.9 for v in unit) - 1 for u in unit]
    docs = spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<float>")
    for sample in (16_384, 20):  # the smaller sample lacks some of the lengths
        found = {r.vec_id: r.n_links for r in near_vectors(docs, sample_rows=sample, block_rows=64).collect()}
        assert [found[i] for i in range(len(table))] == want


def test_near_vectors_that_differ_along_few_directions(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(700, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = base.copy()
    for row, (i, j) in zip(near, draw.integers(0, 700, (700, 2)), strict=True):
        row += 0.45 * (base[i] - base[j]) / max(1e-9, np.linalg.norm(base[i] - base[j]))  # towards one other vector, away from another
    table = np.concatenate([base, near])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")).collect()}
    assert links.sum() > 700 and [found[i] for i in range(len(table))] == links.tolist()


def test_cells_of_vectors_are_as_large_as_a_block():
    vectors = np.random.default_rng(3).normal(size=(500, 8))
    sample = pa.chunked_array([pa.array(vectors.tolist())])
    assert len(Cells(sample, 1_000_000, 2_048, 65_536).centres[8]) == 16


def test_near_vectors_in_blocks_of_several_tiles(spark):
    base = np.random.default_rng(4).normal(size=(1_300, 16))
    table = np.concatenate([base, base * 2 + 0.01])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors(docs, block_rows=4_096).collect()}
    assert [found[i] for i in range(len(table))] == links.tolist()


def test_main_text():
    page = """<html><head><title>T</title><script>"</p>"</script></head><nav><a href=x>Home</a></nav><div class="ad">Buy this now</div>
    <article><h1>A&amp;B</h1><p>It was the best of the times and it was the worst of them all, as they say in the book.<p>Short.</article>
    <div id=comments><p>This is what I think of the article and of the people in it, and that is all there is to it.</div><footer>x</footer>"""
    assert main_text(page).split("\n") == ["A&B", "It was the best of the times and it was the worst of them all, as they say in the book.", "Short."]
    assert main_text("") == ""


def test_linked_lines_stay_in_the_article_and_linked_blocks_after_it_go():
    text = "This is the first line of an article that says what it is about and why it was written."
    more = "It goes on with a second line, which is as long as the first and has the same words in it."
    linked = "All the figures of the year in one table, which is on the page of the city and can be read there"
    page = (f"<article><p>{text}</p><ul><li><a href=x>{linked}</a></li></ul><p>{more}</p></article>"
            f"<a href=y><div>{linked}</div><div>{more}</div></a><p>{text}</p>")
    assert main_text(page).split("\n") == [text, linked, more, text]


@pytest.mark.parametrize("page", ["<p>x</p>" + "<a " * 100_000, "<div>" * 100_000 + "x" + "</div>" * 100_000,
                                  "<div>" * 50_000 + "x" + "</li>" * 50_000])
def test_pages_with_very_many_open_tags(page):
    assert main_text(page).startswith("x")


def test_unclosed_comment_hides_the_rest():
    text = "This is the only line of an article, and it is followed by a comment that has no end."
    assert main_text(f"<article><p>{text}</p><!-- <p>{text}</p>") == main_text(f"<article><p>{text}</p><!-- more") == text


def test_main_text_in_a_wrapper_named_after_its_sidebar():
    text, other = (f"It was the {w} of the times and it was the worst of them all, as they say in the book." for w in ("best", "last"))
    for page in (f"<article><p>{text}</article>", f"<main><div class=has-sidebar><article><p>{text}</article></div></main>",
                 f"<article><p>{text}<div class=related><article><p>{other}</article></div></article>",
                 f"<main><p>{text}</main><div id=comments><article class=comment-body><p>{other}</article></div>",
                 f"<main><p>{text}<div class=sidebar><p>{other}</div></main><aside><article><p>{other}</article></aside>"):
        assert main_text(f'<div class="layout has-sidebar">{page}</div>') == text


def test_credentials(spark):
    """The credentials are made up for the test."""
    draw = random.Random(4)

    def key() -> str:
        return "".join(draw.choices("0123456789abcdef", k=40))

    assert [s[:3] for s in known_spans("é token = " + "ab" * 12)] == [("assign", 2, 34), ("hex", 10, 34)]
    assert known_spans("token: abc") == [] and known_spans("AKIA" + "Q" * 15) == []
    table = [(i, f'secret="{key().upper()}"') for i in range(50)] + [(90, "see " + key().upper()), (91, "an" * 15), (92, None)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert found[90] == ["format"] and found[91] == found[92] == []
    assert Automaton(["ab12"] * 30).likelihood("ab12") > Automaton(["ab12"] * 30).likelihood("zzzz")


def test_rare_credential_formats_are_learned_beside_frequent_ones(spark):
    """The credentials are made up for the test."""
    draw = random.Random(6)

    def key(alphabet: str) -> str:
        return "".join(draw.choices(alphabet, k=40))

    rich = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    table = [(i, "see " + key(rich[:16])) for i in range(3000)] + [(5000 + i, "token: " + key(rich)) for i in range(20)]
    table += [(9000 + i, "see " + key(rich)) for i in range(20)] + [(9900, "a " + "losasmente" * 3)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets(spark.createDataFrame(table, "doc_id long, text string"), sample=500).collect()}
    assert sum(found[9000 + i] == ["format"] for i in range(20)) >= 15 and found[9900] == []


def test_every_long_run_is_judged_and_stays_with_its_row(spark):
    """The credentials are made up for the test."""
    draw = random.Random(7)

    def key(n: int = 40) -> str:
        return "".join(draw.choices("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=n))

    part = "XqZ" + "0123456789ab" * 2 + "Zk9RtY3mWp8LsQ2v"
    table = [(i, f"token: {key()}") for i in range(200)] + [(None, "see " + key()), (None, "none"), (900, key()), (900, "none"), (901, part)]
    found = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in secrets(spark.createDataFrame(table, "doc_id long, text string")).collect()]
    assert sorted(s for i, s in found if i is None) == [[], [("format", 4, 44)]] and sorted(s for i, s in found if i == 900) == [[], [("format", 0, 40)]]
    assert dict(found)[901] == [("format", 0, len(part)), ("hex", 3, 27)]
    long = Automaton(["0" * 1000] * 20)
    assert long.likelihood("0" * 1000) > long.likelihood("0" * 128)


def test_identity_terms_are_treated_alike():
    x = np.array([[1, 1, 0], [1, 1, 0], [0, 1, 0], [0, 0, 1], [0, 0, 1], [0, 0, 0]], np.float32)
    y, swap = np.array([1, 1, 1, 0, 0, 0]), np.array([[0, -1, 1]] * 3 + [[0, 1, -1]] * 2, np.float32)
    plain, fair = fit(x, y, swap[:0])[0], fit(x, y, swap, fairness=20.0)[0]
    assert abs(fair[1] - fair[2]) < 0.2 * abs(plain[1] - plain[2]) and fair[0] > 0


def test_targets_of_equal_sources(spark):
    """Sources that fill up together still share the whole budget, whatever their order."""
    sizes = [10, 1000, 10, 10, 1000]
    found = targets(spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")).collect()
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(sizes))
    rates = {round(r.target / r.weight, 6) for r in found if r.target < 2 * r.source_size}
    assert len(rates) == 1 and all(r.target <= 2 * r.source_size for r in found)


def test_stages_keep_columns_of_any_name(spark):
    names = ["d", "i", "kd", "ki", "digest_", "id_", "key_", "row", "row_", "name_", "file_", "before_"]
    table = [(n, f"text {n % 4} " + "word " * n, *range(len(names))) for n in range(20)] + [(3, "text 3 word word word ", *range(len(names)))]
    docs = spark.createDataFrame(table, "doc_id long, text string, " + ", ".join(f"{c} int" for c in names))
    for stage in (without_exact_copies, without_near_copies, lambda rows: in_stored_order(stored(rows, "test-names"))):
        left = stage(docs)
        assert left.columns[:len(docs.columns)] == docs.columns
        assert {tuple(r[2:14]) for r in left.collect()} == {tuple(range(len(names)))}


def test_toxicity_learns_from_slices_with_one_label(spark):
    """Made-up texts, the toxic ones first, so that whole slices hold one label only."""
    table = [(i, "vile words" if i < 400 else "kind words", int(i < 400)) for i in range(1000)]
    docs = spark.createDataFrame(table, "doc_id long, text string, toxic int").coalesce(1)
    found = {r.text: r.toxicity for r in scored(docs, trained(docs, docs.select("doc_id", "toxic"))).collect()}
    assert found["vile words"] > 0.5 > found["kind words"]


def test_toxicity(spark):
    table = [(i, f"the {'awful' if i % 4 == 0 else 'plain'} word {i % 7}") for i in range(200)] + [(900, None)]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in scored(docs, trained(docs, labels)).collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(200)) and 0 <= found[900] <= 1
    assert scored(docs, trained(docs, labels.limit(0))).first().toxicity < 0.5


def test_training_on_swapped_identity_terms(spark):
    # Made-up sentences in which the label goes with the group named three times out of four.
    table = [(i, f"{'women' if (i % 2 == 0) != (i % 8 < 2) else 'men'} wrote {'awful' if i % 2 == 0 else 'plain'} word {i % 7}", int(i % 2 == 0))
             for i in range(400)]
    docs = spark.createDataFrame(table, "doc_id long, text string, toxic int")
    pair = spark.createDataFrame([(0, "women wrote a word"), (1, "men wrote a word")], "doc_id long, text string")

    def gap(fairness: float) -> float:
        model = trained(docs, docs.select("doc_id", "toxic"), fairness=fairness)
        score = {r.doc_id: r.toxicity for r in scored(pair, model).collect()}
        return abs(score[0] - score[1])

    assert gap(20.0) < 0.2 * gap(0.0)


def test_url_rules_and_models(spark):
    urls = ["https://WWW.x.example.com/en/1", "http://a.example.com/en/?q", "http://a.com/x#y", "http://b.net/fr/1", "http://b.net", None, "b.com/", "a://notcom/"]
    found = {r.page_id: r for r in judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(8)] == [
        ("www.x.example.com", "/en/1", "example.com/en/"), ("a.example.com", "/en/", "example.com/en/"), ("a.com", "/x", "com/"),
        ("b.net", "/fr/1", "net/fr/"), ("b.net", "", None), ("", "", None), ("", "", None), ("notcom", "/", None)]
    assert [found[i].verdict for i in range(4)] == ["block", "block", "allow", "block"] and found[5].verdict == "allow"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (exact_copies, near_copies, repeated_passages, mixed_documents, training_order, secrets):
        assert job(none).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert judged(spark.createDataFrame([], "page_id long, url string")).count() == 0
