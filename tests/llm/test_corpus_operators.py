"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts here are made up."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripml.llm import (
    bpe, chat_format, embedding_dedup, exact_dedup, html_text, language_id, minhash_dedup, mixing, secret_scan,
    token_files,
)
from tripml.llm.tables import tokenizer_path
from tripml.llm.wavelet import WaveletMatrix

DOCS = "doc_id long, text string, source string, kept string, digest string, id int"
LONG = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon " * 400
ODD = [None, "", " \n\t", "a", "a  b", " a b ", "İstanbul ΣΑΣ naïve café", "it's <|endoftext|> done", "x" * 3000,
       "漢字 🙂 \x1c ½²", "tail  ", LONG, LONG, "one two three"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", 7) for i, t in enumerate(ODD)], DOCS)


@pytest.fixture(scope="module")
def queries():
    byte_file, word_file = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")
    assert os.path.exists(word_file)
    return {
        "exact": exact_dedup.exact_duplicates, "near": minhash_dedup.near_duplicates, "secrets": secret_scan.secret_spans,
        "mix": mixing.mix_sources, "bpe": lambda d: bpe.encoding_digests(d, byte_file),
        "language": lambda d: language_id.identify_languages(d, None),
    }


@pytest.mark.parametrize("name", ["exact", "near", "secrets", "mix", "bpe", "language"])
def test_every_document_has_a_row_and_an_empty_table_none(docs, queries, name):
    found = queries[name](docs)
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(len(ODD)))
    assert queries[name](docs.where("false")).count() == 0


def test_exact_duplicates_by_brute_force(docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.exact_duplicates(docs, counters=2).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in ODD]
    for i, p in enumerate(plain):
        same = [j for j, q in enumerate(plain) if q == p]
        keep = min(same, key=lambda j: (-len(ODD[j] or ""), j))
        assert got[i] == (keep, len(same), hashlib.sha256(p.encode()).hexdigest())


def test_near_duplicates_by_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [[f"w{x}" for x in rng.integers(0, 5000, 120)] for _ in range(6)]
    texts = []
    for words in base:
        for edits in (0, 1, 3, 6, 10, 16):
            copy = list(words)
            for at in rng.integers(0, 120, edits):
                copy[at] = f"e{rng.integers(0, 10 ** 6)}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 2]) for i in range(len(w) - 1)} for w in (t.split() for t in texts)]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            label[i] = min(label[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b))
    found = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_documents_that_are_only_alike_make_no_square_of_rows(spark, monkeypatch):
    shared, n, rows = " ".join(f"w{i}" for i in range(400)), 200, []
    texts = [f"{shared} " + " ".join(f"d{i // 2 if i < 20 else i}x{j}" for j in range(90)) + f" end{i}" for i in range(n)]

    def counted(df, saved=minhash_dedup.saved):
        df = saved(df)
        rows.append(df.count())
        return df

    monkeypatch.setattr(minhash_dedup, "saved", counted)
    found = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 if i < 20 else i for i in range(n)}
    assert max(rows) <= 2 * minhash_dedup.BANDS * n, rows


def test_bpe_equals_the_library_and_decodes_to_the_text(docs):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokens = bpe.with_decoded_text(bpe.with_token_ids(docs, tokenizer_path("byte_bpe_50k.json")), tokenizer_path("byte_bpe_50k.json"))
    for r in tokens.collect():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_token_files_round_trip(spark, docs, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", path, end_id=2, shard_tokens=500)
    library, start = Tokenizer.from_file(path), 0
    for r in token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = np.array([*library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_hold_documents_without_an_id(spark, scratch):
    rows = [(2**60 + 1, "one two"), (None, "three"), (-5, None), (None, None), (0, "four")]
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path,
                                  tokenizer_path("word_bpe_49k.json"), end_id=2)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -5, 0, 2**60 + 1]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(5)]
    assert min(r.n_tokens for r in found) == 1


def test_wavelet_matrix_answers_like_an_array():
    ids = np.random.default_rng(0).integers(0, 700, 3000)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 16).to_bytes())
    assert (matrix.to_array() == ids).all() and [matrix[i] for i in range(0, 3000, 97)] == ids[::97].tolist()
    for value in (0, int(ids[-1]), 699):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places) and matrix.count(value, 1500) == (places < 1500).sum()
        assert [matrix.find(value, k) for k in range(len(places))] == places.tolist()
    assert matrix.count(1 << 20) == 0


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang"), "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95


def test_secrets_at_hits_equal_a_full_search():
    body = "a" * 30
    digits, rest = "", zlib.crc32(body.encode())
    while rest:
        rest, d = divmod(rest, 62)
        digits = secret_scan.BASE62[d] + digits
    good = "ghp_" + body + digits.rjust(6, "0")  # an invented token with a right checksum
    text = f'é password = "hunter2hunter2" token:abc AKIA{"Q" * 16} {"0af" * 12} API_KEY=12345678 {good} ghp_{"z" * 36}'
    found = secret_scan.find_secrets(text)
    assert [k for *_, k in found] == ["assign", "access", "hex", "assign", "github"]
    assert [text[a:b] for a, b, k in found if k in ("github", "hex")] == ["0af" * 12, good]


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), None if i % 9 == 0 else f"s{i % 4}") for i in range(900)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert (found["taken"] <= 2 * found["size"]).all()
    by = found.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert ((by["taken"] - by["target"]).abs() <= 50).all()
    assert abs(by["target"].sum() - 1.5 * found["size"].sum()) < 1


def test_mix_of_thousands_of_sources(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'one two three' AS text", "concat('site', id) AS source")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 6000
    assert sum(r.target for r in found) == pytest.approx(1.5 * 3 * 6000)
    assert all(abs(r.taken - r.target) <= 1.5 for r in found)


def test_targets_on_two_columns_hold_together(spark):
    rows = [(f"s{i % 3}" if i % 3 else None, f"l{i % 4}", 10 + i) for i in range(60)]
    docs = spark.createDataFrame(rows, "source string, lang string, words long")
    total = float(sum(n for *_, n in rows))
    goals = {"source": {None: 0.2 * total, "s1": 0.7 * total, "s2": 0.6 * total},
             "lang": {"l0": 0.0, "l1": 0.3 * total, "l2": 0.4 * total, "l3": 0.8 * total}}
    tables = {c: spark.createDataFrame(list(g.items()), f"{c} string, target double") for c, g in goals.items()}
    rate = {(r.source, r.lang): r.rate for r in mixing.balanced_rates(docs, tables).collect()}
    for at, goal in enumerate(goals.values()):
        for value, target in goal.items():
            assert sum(n * rate[s, l] for s, l, n in rows if (s, l)[at] == value) == pytest.approx(target, abs=1e-5)
    # Balanced rates are products of one factor per source and one per language.
    assert rate[None, "l1"] * rate["s1", "l2"] == pytest.approx(rate[None, "l2"] * rate["s1", "l1"])


def test_page_text_without_its_surroundings():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies, many, many.</div>
    <ul class="menu"><li><a href="/">Home</a><li><a href="/b">B</a></ul><div class="post"><h2>Title &amp; more</h2>
    <p>First, a <b>long</b>&nbsp;paragraph,<br>with commas, that says a good deal about nothing in particular, and goes on.
    <p>Second one, somewhat shorter, but still text.<script>var a = "</p>"</script></div>
    <div class="comments"><p>I disagree, strongly, with all of this, and so on, and on, and on.</p></div>
    <footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == (
        "Title & more\nFirst, a long paragraph, with commas, that says a good deal about nothing in particular, and goes on.\n"
        "Second one, somewhat shorter, but still text.")
    assert html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""


LINE = "A long line, with commas, that says a good deal about nothing in particular, and then goes on for a while."


@pytest.mark.parametrize("page", [
    '<article class="post category-search"><p>{0}</p><h2 id="search-trees">Trees</h2><section id="discussion"><p>So.</p></section></article>',
    '<div><div class="elementor-widget"><p>{0}</p></div><div class="elementor-widget"><h2>Trees</h2><p>So.</p></div></div>',
    '<form id="aspnetForm"><div class="menu"><a href="/">Home</a></div><div><p>{0}</p><h2>Trees</h2><p>So.</p></div></form>',
    '<div class="sidebar"><p>{0}</p><h2>Trees</h2><p>So.</p></div><div class="comments"><p>No, no, and no.</p></div>',
])
def test_names_and_forms_do_not_remove_an_article(page):
    assert html_text.main_text(f"<body>{page.format(LINE)}</body>") == f"{LINE}\nTrees\nSo."


def test_short_sections_stay_beside_long_ones():
    long, short = f"<section>{f'<p>{LINE}</p>' * 10}</section>", "<section><p>So.</p></section>"
    for page in (f"<main>{long}{short}</main>", f"<main><div>{long}</div>{short}</main>", f"<div>{long}{short}</div>"):
        assert html_text.main_text(page) == f"{LINE}\n" * 10 + "So."


def test_vectors_by_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(20, 16))
    rows = [(b + rng.normal(size=16) * s).tolist() for b in base for s in (0, 0.1, 0.3, 0.45)] + [None, [0.0] * 16, [float("nan")] * 16]
    unit = np.array([r / np.linalg.norm(r) for r in np.array(rows[:80])])
    near = unit @ unit.T >= 0.9
    found = embedding_dedup.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), tile_rows=30)
    got = {r.vec_id: r for r in found.collect()}
    assert [got[i].n_links for i in range(83)] == [*(near.sum(axis=1) - 1), 0, 0, 0]
    label = embedding_dedup.smallest_reachable(80, *np.nonzero(near))
    assert [got[i].component_id for i in range(83)] == [*label, 80, 81, 82]


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "a <|im_end|>")]
    found = chat_format.rotated_dialogues(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert sorted({r.perspective for r in found}) == ["ann", "bob", "unknown"] and len(found) == 12
    for r in found:
        trained = r.rendered[r.train_start: r.train_end]
        assert bool(trained) == (r.role == "assistant")
        assert r.rendered.count("<|im_end|>") == 1


def test_pipeline_decides_on_rows_and_not_on_ids(spark):
    long = [" ".join(f"t{k}w{i}" for i in range(100)) for k in range(5)]
    rows = [(1, long[0]), (1, long[0]), (2, long[1]), (2, long[2]), (3, long[2] + " more"), (2, long[3]), (0, long[3]), (None, long[4])]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    exact = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted(r.text for r in exact.collect()) == sorted([*long, long[2] + " more"])
    assert {r.doc_id for r in exact.where(F.col("text") == long[3]).collect()} == {0}
    near = corpus_pipeline.without_near_copies(spark, exact, "")
    assert sorted(r.text.removesuffix(" more") for r in near.collect()) == sorted(long)
    mixed = corpus_pipeline.mixed_sources(spark, near, "")
    assert mixed.columns == docs.columns
    assert 7 <= mixed.count() <= 8  # one and a half times five documents
