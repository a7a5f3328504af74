"""Spelling variants, repeated passages and collocations against brute force. All texts are made up for the tests."""

import random
import re

import pytest

from tripml.llm import html_text, language_id, repeats, spelling

COLUMNS = "doc_id long, text string, lang string, a string, n int, word string, kept string"
LONG = " ".join(f"w{i}" for i in range(400))


def table(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, lang, "x", 1, "y", "z") for i, text, lang in rows], COLUMNS)


def random_rows(seed, words, n=60):
    pick = random.Random(seed)
    passages = [" ".join(pick.choice(words) for _ in range(30)) for _ in range(3)]
    rows = []
    for i in range(n):
        parts = [pick.choice([*passages, "", " ".join(pick.choice(words) for _ in range(pick.randint(0, 60)))]) for _ in range(4)]
        rows.append((i, pick.choice([" ", ", ", "\n", "\t"]).join(parts), pick.choice(["en", "de", None])))
    return [*rows, (n, None, "en"), (n + 1, "", None), (n + 2, " \n", "en"), (n + 3, LONG, "fr"), (n + 4, LONG, "fr")]


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    counts = {"planetarx": 2, "planetary": 30, "planetarys": 400, "planetaryz": 400, "aaaaaaaa": 2, "aaaaaaa": 25,
              "élevateur": 40, "elevateur": 2, "aabaaaaa": 2, "shorty": 90, "lonelyword": 1}
    pick = random.Random(3)
    counts |= {"".join(pick.choice("ab") for _ in range(pick.randint(7, 9))): pick.choice([2, 3, 40, 700]) for _ in range(60)}
    docs = table(spark, [(1, " ".join(w for w, n in counts.items() for _ in range(n)), "en"), (2, None, None), (3, "", "en")])
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert root("planetarx") == "planetarys"
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("common", [0, 1000])
def test_repeated_passages(spark, monkeypatch, common):
    """Passages are found whether or not their prefixes count as common; repeated rows are one document."""
    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "PART_BYTES", 4000)
    rows = random_rows(5, ["a", "b", "c", "dd", "é"])
    seen, want = set(), {}
    for i, text, _ in rows:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            passage = tuple(words[at: at + 20])
            gone |= set(range(at, at + 20)) if passage in seen else set()
            seen.add(passage)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert want[len(rows) - 1] == (400, 400, "")
    again = [*rows, rows[0], (None, LONG + " more", "fr")]
    found = repeats.without_repeats(table(spark, again)).collect()
    assert len(found) == len(again)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == want | {None: (401, 400, "more")}


def test_nested_lists_stay_inside_their_menu_or_article():
    story = "A long story about lists, with commas, and with many more words than any menu has. " * 4
    page = (f"<body><nav><ul><li>Home<ul><li>Inner</li></ul></li><li>Later item</li></ul></nav><article><p>{story}</p>"
            "<ul><li>First<ul><li>Nested</li></ul></li><li>Second</li></ul></article></body>")
    assert html_text.main_text(page).split("\n") == [story.strip(), "First", "Nested", "Second"]
    menu = f"<body><div class='menu'><ul><li>One<ul><li>Two<li>Three</ul><li>Four</ul></div><article><p>{story}</p></article></body>"
    assert html_text.main_text(menu) == story.strip()


def test_languages_are_learnt_from_whole_texts(spark):
    """All texts open with the same long passage; only what follows tells the languages apart."""
    opening = "lorem ipsum dolor sit amet " * 60
    rows = [(i, opening + ("the house and the garden " if i % 2 else "das haus und der garten ") * 120, "en" if i % 2 else "de")
            for i in range(200)]
    model = language_id.fit_language_model(table(spark, rows))
    names = language_id.identify_languages(table(spark, [(1, "the garden and the house", None), (2, "der garten und das haus", None),
                                                         (3, "a", None), (4, "12 !", None)]), model).collect()
    assert [r.lang_pred for r in names][:2] == ["en", "de"]
    assert names[2].lang_pred in ("en", "de") and names[3].lang_pred == "und"
