"""Held-out accuracy of the classifiers, and main text, surrogates and search on small inputs."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm.html_extraction import main_text, minimum_cut
from tidepool.llm.language_id import LanguageModel, codewords, fit_languages
from tidepool.llm.pii_surrogates import replace_personal_data
from tidepool.llm.topk_search import nearest_vectors
from tidepool.llm.toxicity import ToxicityModel, fit_toxicity

# Invented languages: each has its own syllables.
SYLLABLES = {"aa": ["ba", "ko", "mi", "tu"], "bb": ["sch", "ein", "ung", "ter"], "cc": ["eau", "oui", "les", "ent"]}


def made_up(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(n))


def test_language_held_out_accuracy():
    rng = random.Random(6)
    rows = [(lang, made_up(rng, lang, rng.randint(3, 60))) for lang in SYLLABLES for _ in range(60)]
    rng.shuffle(rows)
    model = LanguageModel([t for _, t in rows[:120]], [lang for lang, _ in rows[:120]])
    got = model.predict([t for _, t in rows[120:]])
    assert (got["lang_pred"] == [lang for lang, _ in rows[120:]]).mean() >= 0.95
    assert model.predict([None, "", "12 !"])["lang_pred"].tolist() == ["und"] * 3
    assert model.predict(["© 2024", "€ 100 – 200", "🙂 🙂", "١٢٣"])["lang_pred"].tolist() == ["und"] * 4
    assert model.predict(["© 2024 schein", "é"])["lang_pred"].isin(list(SYLLABLES)).all()
    assert LanguageModel([], []).predict(["text"])["lang_pred"].tolist() == ["und"]
    code = codewords(8)
    assert min((code[a] != code[b]).sum() for a in range(8) for b in range(a)) >= 5


def test_toxicity_held_out_accuracy():
    rng = random.Random(7)
    texts, labels = [], []
    for i in range(600):
        words = made_up(rng, "aa", rng.randint(5, 80)).split()
        if i % 3 == 0:  # "blarg" and "zonk" are made-up insults
            words.insert(rng.randrange(len(words)), rng.choice(["blarg", "Zonk!"]))
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = ToxicityModel(texts[:450], labels[:450])
    assert ((model.score(texts[450:]) >= 0.5) == np.array(labels[450:])).mean() >= 0.95
    assert (model.score([None, "", "..."]) < 0.5).all()
    assert ToxicityModel([], []).score(["x"]).tolist() == [0.0]
    assert ToxicityModel(["a", "b"], [1, 1]).score(["x", None]).tolist() == [1.0, 1.0]


def test_toxicity_learns_from_every_labelled_text(spark):
    """"blarg" and "zonk" are made-up insults; the second stands only in the 400 texts whose ids have the largest hashes."""
    rng = random.Random(9)
    ids = [r["id"] for r in spark.range(2900).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, f"{made_up(rng, 'aa', 4)} {'blarg' if n < 2500 else 'zonk'} {made_up(rng, 'aa', 4)}", 1) for n, i in enumerate(ids)]
    rows += [(i, made_up(rng, "aa", 9), 0) for i in range(2900, 5800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    texts = [made_up(rng, "aa", 8) for _ in range(50)]
    assert (model.score([f"{t} zonk" for t in texts]) >= 0.5).mean() >= 0.9
    assert (model.score(texts) < 0.5).mean() >= 0.9


def test_minimum_cut_is_minimal():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randint(1, 8)
        evidence = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 2) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(side):
            return (sum(max(e, 0) if not s else max(-e, 0) for e, s in zip(evidence, side))
                    + sum(c for (a, b), c in edges.items() if side[a] != side[b]))
        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2 ** n))
        assert abs(cost(minimum_cut(evidence, edges)) - best) < 1e-9


def test_main_text():
    page = """<title>T</title><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, as all pages do.</div>
        <article><h1>A &amp; B</h1><p>First  paragraph<br>of the text.<p>Second <b>one.</p></article>
        <div id="comments"><p>I think that this page is wrong about everything it says.</p></div><footer>&copy; 2024</footer><p"""
    assert main_text(page) == "A & B\n\nFirst paragraph of the text.\n\nSecond one."
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""


def test_surrogates(spark):
    # All names, numbers and secrets here are made up for the test.
    rows = [(1, "Mr. John Smith wrote to ann@mail.example.com."), (2, "Later Mr. Smith called +1 (555) 555-0100, Ann@mail.example.com too"),
            (2, "card 4111111111111111 password=abc123def"), (3, None), (4, ""), (5, "nothing")]
    got = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    texts = [r["text"] for r in got if r["replaced"]]
    assert len(got) == len(rows) and len(texts) == 3
    full, later, card = (next(t for t in texts if w in t) for w in ("wrote", "Later", "card"))
    assert full.split()[2] == later.split()[2] and full.split()[2] != "Smith"
    assert full.split()[-1].rstrip(".") == later.split()[-2].lower()
    digits = [int(c) for c in card.split()[1]]
    assert len(digits) == 16 and sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert {r["text"] for r in got if not r["replaced"]} == {None, "", "nothing"}


def test_surrogates_cover_whole_secrets_and_all_mentions_of_a_name(spark):
    # All names and secrets here are made up for the test.
    token = "k7Qz" * 200
    texts = [f"token={token} end", '{"password": "abc def 12345", "user": 7}', f'api_key: "{token}"',
             "Dr. Martin Luther Kingsol spoke. Later Kingsol's friend met Martin Kingsol. The end.",
             "Prof. Dr. J. R. van Dornik The lecture. Dornik left. The end."]
    got = {r["doc_id"]: r["text"] for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    assert got[0].startswith("token=") and got[0].endswith(" end") and len(got[0]) == len(texts[0])
    assert "k7Qz" not in got[0] + got[2]
    assert got[1].startswith('{"password": "') and got[1].endswith('", "user": 7}') and not {"abc", "def", "12345"} & set(got[1].replace('"', " ").replace(",", " ").split())
    first, _, last = got[3].split()[1:4]
    assert not any(w in got[3] for w in ("Martin", "Luther", "Kingsol"))
    assert got[3].endswith(f"Later {last}'s friend met {first} {last}. The end.")
    words = got[4].split()
    assert words[:2] == ["Prof.", "Dr."] and words[2] != "J." and words[3] != "R." and words[4] == "van"
    assert got[4].endswith(f"van {words[5]} The lecture. {words[5]} left. The end.") and words[5] != "Dornik"


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 16]) for i in range(300)]
    odd = [(300, None), (302, [None] * 6), (304, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    for q in range(0, 300, 20):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert sorted(got.pop(q)) == [(k + 1, i, scores[i]) for k, i in enumerate(order)]
    assert not got


STORY = "".join(f"<p>The harbour master counted {n} boats before the storm reached the outer islands that night.</p>" for n in range(3, 9))
ADVERT = '<div class="ad">Buy our boats now, only this week, at half the usual price.</div>'


@pytest.mark.parametrize("page", [
    # Made-up pages whose wrappers have names that also stand for boilerplate.
    f'<div class="layout has-sidebar"><article>{STORY}</article></div>', f'<div class="elementor-widget-text-editor">{STORY}</div>',
    f'<div id="page-with-menu"><div>{STORY}</div></div>', f"<form><div>{STORY}</div></form>",
    f'<article><p>An introduction to the work of the harbour office, in two parts.</p><section class="related-work">{STORY}</section></article>'])
def test_wrappers_keep_their_article(page):
    comment = '<div class="comment-list"><p>Great article, thank you for writing about our harbour again.</p></div>'
    text = main_text(f"<body><nav><a href=x>Home</a></nav>{page}{ADVERT}{comment}<footer>All rights reserved.</footer></body>")
    assert text.count("harbour master") == 6
    assert not any(word in text for word in ("Buy", "Great", "Home", "rights"))


def test_pages_of_unfinished_tags_are_read_quickly():
    start = time.perf_counter()
    assert "harbour" in main_text(f"<article>{STORY}</article>" + "<div class=a " * 20000)
    assert time.perf_counter() - start < 5


def test_repeated_queries_and_large_components(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), *[(i, [float(i), 1.0]) for i in range(1, 9)], (9, [5000.0, -3.0]), (10, [-90000.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, vectors.where("vec_id IN (0, 10)")).collect()
    want = []
    for own, query in (rows[0], rows[1], rows[-1]):
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(query, v)), i) for i, v in rows if i != own)
        want += [(own, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_languages_are_learnt_from_whole_texts(spark):
    # Made-up texts whose languages differ only after a long common part.
    common = "0 " * 15_000
    rows = [(common + word * 2_000, lang) for word, lang in (("hund katze ", "de"), ("chien chat ", "fr")) for _ in range(3)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.predict(["katze hund katze", "chat chien chat"])["lang_pred"].tolist() == ["de", "fr"]
