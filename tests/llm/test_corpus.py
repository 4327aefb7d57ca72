"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows with odd ones among them."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kassaflow.llm import (
    automata, benchmark_leaks, host_trust, line_rules, page_text, repeated_passages, secret_scan, set_join, token_table, toxicity, zip_archive)

ODD = ["", None, " \n\t ", "one", "a\x0bb a\x0bb\na\x0bb", "İ ΣΑΣ <|endoftext|>it's 12³ \x1c\x85 漢字 🙂", "same text here " * 40, "same text here " * 40]


def some_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [some_text(rng, rng.randint(3, 160)) for _ in range(60)]
    for t in out[:12]:  # near copies with a few words changed
        words = t.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "new"
        out.append(" ".join(words))
    return out + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long")  # ``id`` and ``n`` clash with names inside


def test_components_of_similar_sets(docs, texts):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        k = min(4, len(w))
        return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set()

    sets = [shingles(t) for t in texts]
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.link_texts(docs, 4, 85).collect()}
    assert got == {i: (len(s), part[i]) for i, s in enumerate(sets)}
    assert len(set(part)) < len(part) - 5


def test_tokens_equal_the_tokenizer(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in token_table.encode_and_decode(docs, path).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_line_figures(docs, texts):
    for r in line_rules.judge_lines(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, g in enumerate(runs) if runs.count(g) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and not (r.base_failed and r.kept)


def test_repeated_passage_is_found_where_it_was_pasted(spark):
    rng = random.Random(3)
    passage = some_text(rng, 52)
    rows = [(i, some_text(rng, 90) + " " + passage * (i < 3) + " " + some_text(rng, 30)) for i in range(9)] + [(90, None), (91, "")]
    found = {r.doc_id: r.passages for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {0, 1, 2}
    assert [any(p.removed for p in found[i]) for i in range(3)] == [False, True, True]
    p = found[2][0]
    assert rows[2][1][p.start : p.end] in passage


def test_repeated_passages_are_whole(spark):
    rng = random.Random(6)
    passages = [some_text(rng, rng.choice((50, 70, 200))) for _ in range(20)]
    rows = [(20 * k + i, f"é {some_text(rng, 40)} {p} {some_text(rng, 40)}") for k in range(3) for i, p in enumerate(passages)]
    rows += [(100 + i, p) for i, p in enumerate(passages[:5])]  # nothing but the passage
    found = {r.doc_id: r.passages for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: [(t[p.start : p.end], p.removed) for p in found[i]] for i, t in rows} == {i: [(passages[i % 20], i >= 20)] for i, _ in rows}


def test_edited_passages_are_found(spark):
    rng, rows = random.Random(5), []
    for i in range(60):
        words = some_text(rng, 50 + i % 12).split()
        edited = list(words)
        edited[rng.randrange(len(words))] = "changed"
        rows += [(2 * i + j, f"{some_text(rng, 60)} {' '.join(p)} {some_text(rng, 60)}") for j, p in enumerate((words, edited))]
    found = {r.doc_id: r.passages for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    both = [i for i in range(60) if 2 * i in found and 2 * i + 1 in found]
    assert len(both) >= 54
    assert all(not found[2 * i][0].removed and found[2 * i + 1][0].removed and found[2 * i][0].cluster == found[2 * i + 1][0].cluster for i in both)


def test_short_and_own_repeats_are_no_shared_passages(spark):
    rng = random.Random(8)
    phrase, own = some_text(rng, 38), some_text(rng, 80)
    rows = [(1, f"{some_text(rng, 50)} {phrase} {some_text(rng, 50)}"), (2, f"{some_text(rng, 50)} {phrase}"), (3, f"{own} {some_text(rng, 9)} {own}"), (3, None), (None, own)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, cluster int, id int")
    assert repeated_passages.repeated_passages(docs).count() == repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_leaks_with_edits(spark):
    rng = random.Random(4)
    items = [some_text(rng, 30) for _ in range(5)] + ["short", None]
    changed = items[1][:50].upper() + "x" + items[1][52:]
    rows = [(0, some_text(rng, 80) + items[0]), (1, "é " * 20 + changed + some_text(rng, 9)), (2, some_text(rng, 200)), (3, None), (4, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()} == {(0, 0), (1, 1), (4, 5)}
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, items).collect()} == {2, 3, 4}
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["é Q: what is the  capital of France? Paris", "what is the capital of Frances", "So: 7 x 8?", "17 x 8", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "7 x 8"), (3, "?!")], "item_id long, text string")
    found = [(r.doc_id, r.item_id, texts[r.doc_id][r.start : r.end], r.edits) for r in benchmark_leaks.find_leaks(docs, items).collect()]
    assert sorted(found) == [(0, 1, "what is the  capital of France", 0), (2, 2, "7 x 8", 0)]
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, items, 20).collect()} == {1, 2, 3, 4}


def test_secrets_are_found_and_masked(spark):
    # made-up credentials
    key, rng = "0123456789abcdef" * 2, random.Random(1)
    rows = [(0, f"é token = \"{key}\" end", 1), (1, "AKIA" + "Z9" * 8, 2), (2, None, 3), (3, "password: abc", 4), (4, "plain words", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {0: [("assign", 2, 43), ("hex", 11, 43)], 1: [("access", 0, 20)], 2: [], 3: [], 4: []}
    masked = {r.doc_id: (r.text, r.n_chars) for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[0] == ('é [secret]" end', 15) and masked[2] == (None, 3) and masked[4] == ("plain words", 5)
    named = spark.createDataFrame([(7, "AKIA" + "Z9" * 8, "b", 1.5)], "secrets int, text string, masked string, _1 double")
    assert tuple(secret_scan.mask_secrets(named).first()) == (7, "[secret]", "b", 1.5)
    learnt = automata.Automaton("".join(rng.choices("0123456789abcdef", k=32)) for _ in range(200))
    assert learnt.log_likelihood("9f" * 10) > learnt.log_likelihood("thereisnosecrethere.") + 12


def test_common_unlabelled_keys_are_found(spark):
    # made-up credentials and card numbers
    rng = random.Random(2)
    key = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    texts = [f"token = {key()}" for _ in range(100)] + [f"see {key()} there" for _ in range(300)]
    texts += ["card " + "".join(rng.choices("0123456789", k=16)) for _ in range(600)] + ["in reports/2024/week_12/storeSales7"] * 9
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    hits = {r.doc_id for r in found if any(s.kind == "format" for s in r.secrets)}
    assert len(hits & set(range(100, 400))) >= 290 and not hits - set(range(100, 400))


def test_archive_round_trip(spark, tmp_path):
    rows = [(5, "u", "x"), (3, None, "x"), (4, "a\nb", None), (9, "", ""), (10, "u", "é" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in zip_archive.read_packages(zip_archive.write_packages(pages, str(tmp_path)), str(tmp_path)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 4: ("response", None), 9: ("revisit", 4), 10: ("response", None)}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_page_text_drops_the_site(spark):
    page = ("<html><body><header><h1>Site</h1></header><nav>menu</nav><div class='box'><p>We are open</p></div><div class='text'><h2>T &amp; U {0}</h2>"
            "<p>a  b<br>c {0}<p>d</div><div id='comments'>me too</div><footer>f</footer>")
    rows = [(i, f"http://a.b/{i}", page.format(i)) for i in range(8)] + [(90, None, None), (91, "x", "")]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[90] == got[91] == "" and got[3].endswith("T & U 3\na b c 3\nd") and "menu" not in got[3] and "me too" not in got[3]
    # the repeated box goes too once its own branch is low: a paragraph alone is never dropped for being repeated
    assert "We are open" not in got[3]


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "post no-comments", "article has-sidebar", "main-content layout-nav-main"])
def test_names_of_frames_and_states_keep_the_article(name):
    assert page_text.main_text(f"<body><div class='{name}'><p>Text</p></div><div class='site-footer'>f</div><ul class='main-nav'><li>m</ul>") == "Text"


def test_links_stay_within_their_block():
    page = '<p>One <a href="/x">two</a>, <span class="b">three</span><span class="share">noise</span> four.</p><p>Five'
    assert page_text.main_text(page) == "One two, three\nfour.\nFive"


def test_menu_without_a_telling_name_goes_through_the_tree(spark):
    page = "<body><div class=a><div class=alpha><a href=/>Start</a> <a href=/b>Shop</a></div><div class=beta><p>Story {0} of {1}</p></div></div>"
    rows = [(i, f"http://tree.org/{i}", page.format(i, i * i)) for i in range(9)] + [(20, "http://one.org/", page.format(1, 1))]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 of 9" and got[20] == "Start Shop\nStory 1 of 1"  # one page alone shows no site


def test_distrust_stops_at_open_domains(spark):
    rows = [(1, "http://bad.co.uk/x", ""), (2, "http://innocent.co.uk/", ""), (3, "http://a.bad.co.uk/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in host_trust.judge_pages(pages, (("bad.co.uk/x", "block"),)).collect()}
    assert got == {1: "block", 2: "allow", 3: "block"}


def test_trust_equals_direct_ranks(spark):
    rng, hosts = random.Random(3), [f"h{i}.org" for i in range(25)]
    ties = {(a, b) for a in hosts for b in rng.sample(hosts, rng.randint(0, 3)) if a != b}
    rows = [(i, f"http://{h}/{'ok' if i % 5 == 0 else 'no' if i % 5 == 1 else ''}", " ".join(f"<a href='http://{b}/'>" for a, b in ties if a == h)) for i, h in enumerate(hosts)]
    rules = tuple((f"{h}/{w}", v) for h in hosts for w, v in (("ok", "allow"), ("no", "block")))

    def ranks(seeds, ways):
        score = {h: 1 / len(seeds) for h in seeds}
        for _ in range(host_trust.STEPS):
            new = {h: 0.15 / len(seeds) for h in seeds}
            for a, b in ways:
                new[b] = new.get(b, 0) + 0.85 * score.get(a, 0) / sum(x == a for x, _ in ways)
            score = new
        return score

    trust, distrust = ranks(hosts[::5], ties), ranks(hosts[1::5], {(b, a) for a, b in ties})
    for r in host_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect():
        assert (r.trust or 0, r.distrust or 0) == pytest.approx((trust.get(r.host, 0), distrust.get(r.host, 0)))
        assert r.verdict == ("allow", "block")[r.page_id % 5] if r.page_id % 5 < 2 else r.verdict == ("block" if distrust.get(r.host, 0) > trust.get(r.host, 0) else "allow")


def test_url_rules_and_trust(spark):
    link = '<a href="http://bad.net/x">'
    rows = [(0, "http://WWW.example.com/en/1?q", ""), (1, "https://m.example.com/en/2", ""), (2, "http://bad.net/fr/1", ""), (3, "http://friend.org/1", link),
            (4, None, None), (5, "no url", ""), (6, "http://good.com/", '<a href="//other.org/">'), (7, "http://other.org/a#b", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow") and got[1][2:] == ("example.com/en/", "block")
    assert got[3][2:] == (None, "block") and got[7] == ("other.org", "/a", None, "allow")
    assert got[4] == got[5] == ("", "", None, "allow")


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hit = [r.predicted for r in rows if r.toxic]
    assert sum(hit) / len(hit) > 0.85 and sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)


def test_disguised_toxic_words(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.learn(docs, labels)
    rows = docs.join(labels.where(toxicity.held_out(labels["doc_id"])), "doc_id").select("text", "toxic").where("text is not null and toxic is not null").collect()
    # made-up disguise: the first letter of every longer word is masked
    found = toxicity.score_texts([re.sub(r"\b\w(?=\w{3})", "*", r.text).encode() for r in rows], model) >= 0.5
    toxic = np.array([r.toxic for r in rows]) == 1
    assert found[toxic].mean() > 0.4 and found[~toxic].mean() <= 0.02


def test_pipeline_keeps_columns_and_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs.limit(0), folder).columns == docs.columns, name
    assert 0 < corpus_pipeline.run(spark, folder).count() < docs.count()
