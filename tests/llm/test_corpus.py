"""Corpus operators against plain versions on small invented rows, with nulls, empty texts, repeats and clashing columns."""

import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import (credential_scan, exact_copies, fingerprints, labelled, main_text, marking, mixing, packing, quality,
                           shingles, similar_texts, token_files, toxicity)
from tidewater.llm.tokens import Encoder, vocabulary_path
from tidewater.session import work_path

SCHEMA = "doc_id long, text string, source string, score string"


def texts(n=60):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(300)]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) + ".\nEnd " + rng.choice(words) for _ in range(n)]
    near = [t.replace(" ", "  ", 1) for t in made[:10]] + [t + " more" for t in made[5:20]]
    return [None, "", " \t", "one", *made, *near, made[0], "é\n\nü  x " * 50]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 7 == 0 else f"s{i % 3}", "mine") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "one", None, None)], SCHEMA)


def test_token_files_round_trip(spark, docs):
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    tokenizer = Tokenizer.from_file(vocabulary_path())
    want = [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in rows]
    found = token_files.read_tokens(spark, token_files.write_tokens(docs, work_path(spark, "t"))).orderBy("start").collect()
    assert [r.ids for r in found] == want and [r.doc_id for r in found] == [r.doc_id for r in rows]


def test_ids_equal_those_of_whole_texts():
    rng = random.Random(8)
    parts = ["the", " cat", "\n", " ", "\t", "é", "日本", "!", "'s", "12", "\u00a0", "\u200b", "\x85", "\r", "<|", "|>", "\x00", "_", "\U0001f600", "a\u0301"]
    made = ["", *parts, *("".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(4000))]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    want = [e.ids + [0] for e in tokenizer.encode_batch(made, add_special_tokens=False)]
    assert [i.tolist() for i in Encoder(vocabulary_path()).ids(made)] == want


def test_words_hold_any_id():
    ids = np.random.default_rng(1).choice([0, 1, 63, 64, 1023, 40000, 2**20 - 1, 2**20, 2**32 - 1], 5000).astype(np.uint32)
    assert (token_files.unpack_words(*token_files.pack_words(ids), len(ids)) == ids).all()


def test_packing_keeps_every_token(docs):
    rows = packing.pack_documents(docs, with_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= packing.LENGTH
    assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(rows.ids, rows.ids_crc32))


def test_packed_ids_are_those_of_the_tokenizer(docs):
    rows = packing.pack_documents(docs, with_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    tokenizer, found = Tokenizer.from_file(vocabulary_path()), []
    for r in rows.itertuples():
        if r.start == 0:
            found.append([])
        assert len(found[-1]) == r.start
        found[-1] += list(r.ids)
    want = [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()]
    assert sorted(found) == sorted(want)


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(50):
        places = sorted({0, *range(0, 60, 4), *(rng.randint(1, 60) for _ in range(8)), 60})
        costs = [rng.randint(0, 5) for _ in places]
        best = [0] + [10**9] * (len(places) - 1)
        price = lambda n, end: 0 if n & (n - 1) == 0 and (n == 16 or end > 28) else 16 - n
        for j in range(1, len(places)):
            best[j] = costs[j] + min(best[i] + price(places[j] - places[i], places[j]) for i in range(j) if places[j] - places[i] <= 16)
        cuts = packing.choose_cuts(places, costs, 16)
        pay = sum(price(b - a, b) + costs[places.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert pay <= best[-1] + 16  # short sequences may also start before the end's reach


def test_exact_copies(docs):
    rows, groups = exact_copies.group_copies(docs).collect(), {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    sizes = sorted(len(g) for g in groups.values() for _ in g)
    assert sorted(r.group_size for r in rows) == sizes and sum(r.kept for r in rows) == len(groups)
    first = {hashlib.sha256(t.encode()).hexdigest(): min((i for i in g if i is not None), default=None) for t, g in groups.items()}
    assert {(r.text_sha256, r.keep_id) for r in rows} == set(first.items())
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(i for i in g if i is not None) for g in groups.values())


def test_golomb_round_trip():
    values = np.unique(np.random.default_rng(2).integers(0, 1 << 60, 1000))
    assert (exact_copies.golomb_decode(*exact_copies.golomb_encode(values)) == values).all()


@pytest.mark.parametrize("width, percent", [(5, 80), (4, 85)])
def test_similar_texts_match_all_pairs(docs, width, percent):
    rows = [r for r in docs.collect()]

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())

    sets = [shingles(r.text) for r in rows]
    links = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    first = [r.doc_id for r in rows]
    for _ in rows:  # the smallest id spreads along the links
        first = [min((first[j] for j in [i, *own] if first[j] is not None), default=None) for i, own in enumerate(links)]
    want = [(str(r.doc_id), len(s), str(c), max(len(n) - 1, 0)) for r, s, c, n in zip(rows, sets, first, links)]
    found = similar_texts.link_similar(docs, width, percent).collect()
    assert sorted(want) == sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.n_links) for r in found)


def test_common_phrases_make_no_candidates(spark, monkeypatch):
    # Made-up texts of six phrases each. Every phrase is in 23 texts, but no two texts share more than one. The last is an edited copy.
    rng = random.Random(5)
    phrases = [[" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(23)] for _ in range(6)]
    rows = [(23 * a + b, " ".join(p[(a * c + b) % 23] for c, p in enumerate(phrases))) for a in range(23) for b in range(23)]
    rows.append((529, rows[7][1] + " and more"))
    frames, write = {}, similar_texts.materialize
    monkeypatch.setattr(similar_texts, "materialize", lambda df, name: frames.setdefault(name, write(df, name)))
    found = similar_texts.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id for r in found if r.n_links} == {7, 529}
    assert frames["shingle-families"].count() < 20


def test_large_families_are_looked_up_again(spark, monkeypatch):
    # Made-up texts that share four fifths of their words, which is too little for a link. The last is an edited copy.
    rng = random.Random(6)
    common = " ".join(f"c{i}" for i in range(320))
    rows = [(i, common + "".join(f" w{rng.randrange(10**9)}" for _ in range(80))) for i in range(40)]
    rows.append((40, rows[7][1] + " and more"))
    sizes, write = {}, similar_texts.materialize
    monkeypatch.setattr(similar_texts, "materialize", lambda df, name: sizes.setdefault(name, write(df, name)))
    monkeypatch.setattr(similar_texts, "FAMILY", 5000)
    monkeypatch.setattr(similar_texts, "survey", lambda *a, f=similar_texts.survey: (sizes.pop("shingle-survey", None), f(*a))[1])
    found = similar_texts.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id for r in found if r.n_links} == {7, 40}
    assert sizes["shingle-families"].count() > 40 // 2 and sizes["shingle-families-split"].count() == 2


def test_many_texts_are_hashed_in_little_memory():
    texts = [" ".join(f"w{i * j % 997}" for j in range(1000)) for i in range(1, 801)]
    tracemalloc.start()
    sets = shingles.shingle_sets(texts, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20 and (sets[700] == shingles.shingle_sets(texts[700:701], 4)[0]).all()


def test_fingerprints_add_up(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("a\nb", "b\na", "a", "b", None)], "ab string, ba string, a string, b string, none string")
    lanes = {c: fingerprints.text_lanes(F.col(c)) for c in df.columns}
    row = df.select(lanes["ab"] == lanes["ba"], fingerprints.add_lanes(lanes["a"], lanes["b"]) == lanes["ab"],
                    fingerprints.remove_lanes(lanes["ab"], lanes["b"]) == lanes["a"], fingerprints.likeness(lanes["a"], lanes["b"]) < 0.5,
                    fingerprints.likeness(lanes["none"], lanes["none"]) == 1).first()
    assert all(row)


def test_fingerprints_share_sentences_of_edited_lines(spark):
    text = " ".join(f"Sentence number {i} stands here." for i in range(20))
    df = spark.createDataFrame([(2, text), (1, text.replace("number", "of another kind"))], "doc_id long, text string")
    row = fingerprints.compare_edited(df).filter("doc_id = 2").first()
    assert row.near_edited > 0.3 > row.near_next


def test_blank_lines_are_nothing_in_common(spark):
    rng = random.Random(4)
    one, other = ["\n\n".join("".join(rng.choices("abcdef ", k=60)) for _ in range(10)) for _ in range(2)]
    df = spark.createDataFrame([(3, one), (2, other), (1, other.replace("\n\n", "\n \r\n"))], "doc_id long, text string")
    near = {r.doc_id: r.near_next for r in fingerprints.compare_edited(df).collect()}
    assert near[3] < 0.4 and near[2] == 1


def test_bitmap_of_ids_grows_with_them(spark, monkeypatch):
    assert marking.bitmap_words(0) == marking.LEAST < marking.bitmap_words(10**6) < marking.bitmap_words(10**7) == marking.MOST
    assert marking.bitmap_words(10**9) is None
    docs = spark.createDataFrame([(i, "mine") for i in [*range(3000), None]], "doc_id long, id string")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 3000, 10), 0, None]], "id long")
    for least, most, others in ((1 << 10, 1 << 10, 500), (1, 1, 0)):  # a small bitmap, and ids that do not fit into one
        monkeypatch.setattr(marking, "LEAST", least)
        monkeypatch.setattr(marking, "MOST", most)
        rows = marking.mark_ids(docs, ids, "doc_id")
        found = rows.collect()
        marked = {r.doc_id for r in found if r._marked}
        assert len(found) == 3001 and set(rows.columns) == {"doc_id", "id", "_marked"}
        assert marked >= {*range(0, 3000, 10), None} and len(marked) <= 301 + others


def test_a_long_text_takes_little_memory():
    rng = np.random.default_rng(3)
    net = quality.Network(rng.normal(0, 0.2, (64, 32)).astype(np.float32), np.zeros(32, np.float32), rng.normal(0, 1, 32).astype(np.float32),
                          np.zeros(1, np.float32))
    text = "Some words, and then again some others. " * 500_000
    tracemalloc.start()
    score = quality.probabilities(net, [text])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(text)
    assert abs(score - quality.probabilities(net, [text[:400_000]])[0]) < 0.01


def test_credentials_are_those_of_plain_matching(spark):
    # Invented credentials, from pieces in random order.
    rules = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    rng = random.Random(6)
    parts = ["password", "PassWd", "api_key", "ApiKey", "token", "\u017fecret", "to\u212aen", '"', "'", " ", ":", "=", " = ", "abcdefghijkl", "/+_.-=",
             "AKIA", "A1B2C3D4E5F6G7", "0a1b2c3d", "deadbeef", "\n", "é", "\U0001f600", "-"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(600)]
    found = credential_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), credential_scan.BASE_RULES).collect()
    want = {i: sorted((m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(rules) for m in re.finditer(p, t, re.A) if len(m[g]) >= least)
            for i, t in rows}
    want = {i: [(a, rules[k][0], b) for a, k, b in spans] for i, spans in want.items()}
    assert sum(map(len, want.values())) > 200
    assert {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in found} == want


def test_credentials_are_found_in_place(spark):
    # Invented credentials.
    text = "é password: abcdefghijkl, token=short AKIA" + "Z" * 14 + " " + "0a" * 8
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in credential_scan.find_secrets(df).collect()}
    assert found == {1: [("assign", "password: abcdefghijkl"), ("access", "AKIA" + "Z" * 14), ("hex", "0a" * 8)], 2: [], 3: []}


def test_mix_meets_its_targets(docs):
    rows = mixing.serve(docs).toPandas()
    assert (rows.taken <= 2 * rows["size"]).all() and abs(rows.target.groupby(rows.source.fillna("")).first().sum() - 1.5 * rows["size"].sum()) < 1
    by = rows.groupby(rows.source.fillna(""))
    assert ((by.taken.sum() - by.target.first()).abs() <= 1).all()


def test_main_text_leaves_out_the_rest():
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=x>Home</a></nav><div class="cookie notice">We use
    the cookies of this site to be with you.</div><article><h1>A &amp; B</h1><p>The cat is on the mat, and it is one of the cats that we
    know by name.<p>So it is.</article><div id=comments><p>First! This is the best of all the posts that I have seen.</div><footer>Imprint</footer>"""
    assert main_text.main_text(page) == "A & B\nThe cat is on the mat, and it is one of the cats that we know by name.\nSo it is."
    assert main_text.main_text("") == ""


def test_pages_without_an_article_element_in_other_languages():
    menu = "<div><a href=x>Start</a> <a href=y>O nas</a></div>"
    long = "Kot siedzi na macie od samego rana i wcale nie chce zejść, choć wszyscy go o to proszą, bo pogoda jest dziś wyjątkowo ładna i ciepła."
    for text in (f"{long}\nPotem poszedł spać.", "Kot siedzi na macie od samego rana i nie chce zejść.\nPotem poszedł spać.",
                 "猫从早上起就坐在垫子上，虽然大家都请它下来，但它完全不想离开，因为今天的天气特别好。\n后来它睡着了。"):
        page = f"<html><body>{menu}<div>{''.join(f'<p>{t}</p>' for t in text.split(chr(10)))}</div></body></html>"
        assert main_text.main_text(page) == text


def test_names_around_an_article_do_not_hide_it():
    text = "The cat is on the mat, and it is one of the cats that we know by name."
    remark = "<div id=comments><article class=comment><p>This is the best of all the posts that I have seen.</article></div>"
    for page in (f'<article class="post category-social"><p>{text}</article>{remark}',
                 f'<div class="no-sidebar"><article><p>{text}</p>{remark}</article></div>',
                 f'<div class="no-sidebar"><main><p>{text}</p>{remark}</main></div>',
                 f'<main><h1>Cats</h1><div class="widget"><article><p>{text}</article></div></main>',
                 f'<div class="sidebar"><article><p>{text[::-1]} It is on the mat.</article></div><article><p>{text}</article>'):
        assert main_text.main_text(page).replace("Cats\n", "") == text, page


def test_links_inside_the_article_stay():
    text = "The cat is on the mat, and it is one of the cats that we know by name."
    story = f"<h1><a href=x>All about cats</a></h1><p>By Ann<p>{text}<ol><li><a href=y>Cats of the world, second edition</a></ol>"
    menu = "<nav><a href=x>Home</a></nav><ul class=related><li><a href=z>More cats</a></ul>"
    want = f"All about cats\nBy Ann\n{text}\nCats of the world, second edition"
    assert main_text.main_text(f"<article>{story}{menu}</article>") == want
    assert main_text.main_text(f"<main>{story}{menu}</main>") == want
    assert main_text.main_text(f"<main><ul><li><a href=x>All posts</a></ul><article>{story}</article></main>") == want


def test_short_texts_are_no_copies_of_each_other():
    # "grumbold" stands for an insult.
    clean, toxic = [f"Word{i} here." for i in range(60)], [f"Grumbold w{i}." for i in range(60)]
    marks = np.r_[np.zeros(60, int), np.ones(60, int)]
    assert "grumbold" in toxicity.toxic_stems(labelled.Sample(clean + toxic, marks, np.ones(120)))


def test_classifiers_learn_from_labels(docs):
    clean = [t for t in texts(150) if t and len(t) > 60]
    # "grumbold" stands for an insult.
    toxic = [t.replace(".", f" grumbold{'s' * (i % 2)}.") for i, t in enumerate(texts(150)[::-1]) if t and len(t) > 60 and "." in t]
    marks = np.r_[np.zeros(len(clean), int), np.ones(len(toxic), int)]
    field = toxicity.train(labelled.Sample(clean + toxic, marks, np.ones(len(marks))))
    rows = toxicity.tag_toxic(docs, field).collect()
    assert len(rows) == docs.count() and max(r.score for r in rows) < 0.3
    insulted = toxicity.tag_toxic(docs.sparkSession.createDataFrame([(1, toxic[0])], "doc_id long, text string"), field).first()
    assert insulted.score > 0.5 and "grumbold" in toxic[0][insulted.toxic_spans[0].start:insulted.toxic_spans[0].end]
    loud = [t.upper() + "!!" for t in clean]
    net = quality.train(labelled.Sample(loud + clean, np.r_[np.zeros(len(loud), int), np.ones(len(clean), int)], np.ones(2 * len(clean))), steps=60)
    assert quality.probabilities(net, clean).mean() > 0.8 > 0.2 > quality.probabilities(net, loud).mean()
    assert quality.score_quality(docs, net).count() == docs.count()
