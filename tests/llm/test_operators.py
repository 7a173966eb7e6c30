"""Corpus operators against brute-force versions and round trips, on small made-up rows with odd ones among them."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import (jaccard_join, kd_sharding, length_buckets, max_score, ordinal_quality, piece_encoding, quality_rules,
                          repeated_passages, warc, wrappers)

WORDS = "the river of stone and light in a quiet town was old but not forgotten by those who left it long ago".split()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, len(WORDS), n), rng.integers(0, 40, n)))


def texts():
    """Made-up documents: NULL, empty, blank and long ones, copies, near copies and a shared passage."""
    base, shared = prose(1, 120), prose(2, 60)
    near = [" ".join("changed" if i == k else w for i, w in enumerate(base.split())) for k in (0, 60, 119)]
    rows = [None, "", " \n\t", "one", base, base, *near, f"{prose(3, 40)} {shared}", f"{shared}\n{prose(4, 30)}", prose(5, 9000), "é " * 70,
            base.upper(), "a b c\na b c\na b c"]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", None if t is None else len(t), i) for i, t in texts()]
    # The last column clashes with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int")


def test_shards_hold_every_row_once(documents):
    rows = kd_sharding.document_shards(documents, shards=3).collect()
    assert sorted(r["doc_id"] for r in rows) == [i for i, _ in texts()]
    assert all(r["size"] == len((t or "").encode()) + 1 for r in rows for i, t in texts() if i == r["doc_id"])
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert kd_sharding.document_shards(documents.limit(0)).count() == 0


def test_shards_weigh_the_same(spark):
    rows = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', int(id % 97)) AS text", "'en' AS lang",
                                        "if(id % 3 = 0, 'hot', string(id)) AS source", "id % 97 AS n_chars")
    total = Counter()
    for r in kd_sharding.document_shards(rows, shards=5).collect():
        total[r["shard"]] += r["size"]
    assert len(total) == 5 and max(total.values()) < 1.02 * min(total.values())


def test_archives_give_back_every_page(spark):
    # Made-up pages whose payloads hold the archive's own separators.
    shared = "<p>\r\n\r\nWARC/1.1\r\n\r\n" + "x" * 100
    pages = [(1, "http://a.example/x", shared), (2, None, shared), (3, "http://a.example/y", None), (4, "http://b.example", "a\r\n"), (5, "u", "a\r\n")]
    got = {r["page_id"]: r for r in warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items() if r["record_type"] != "response"} == {2: ("revisit", 1)}


def test_records_find_each_other_in_either_direction(spark, tmp_path):
    # A made-up archive: the first response names its request and metadata, the second is named, the third stands alone.
    record = lambda kind, name, *others: "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>",
                                                      *(f"WARC-Concurrent-To: <{o}>" for o in others), "Content-Length: 4", "", "a: b", "", ""])
    (tmp_path / "one.warc").write_text("".join([
        record("request", "q1"), record("response", "r1", "q1", "m1"), record("metadata", "m1"),
        record("response", "r2"), record("request", "q2", "r2"), record("metadata", "m2", "r2"), record("metadata", "m3", "r2"),
        record("revisit", "r3", "unknown")]), newline="")
    got = warc.assemble_captures(warc.read_archive(spark, str(tmp_path))).collect()
    ids = lambda r: tuple(r[c] and r[c]["record_id"] for c in ("answer", "request", "metadata"))
    assert sorted(map(ids, got), key=str) == [("<r1>", "<q1>", "<m1>"), ("<r2>", "<q2>", "<m2>"), ("<r3>", None, None)]


def jaccard_by_hand(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {(i, len(s), part[i]) for i, s in sets.items()}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_texts_are_grouped(documents, width, percent):
    got = jaccard_join.jaccard_groups(documents, width, percent).collect()
    assert {tuple(r) for r in got} == jaccard_by_hand(texts(), width, percent)


def test_texts_are_split_by_id(spark):
    texts = spark.range(5000).selectExpr("id - 100 AS doc_id", "string(id) AS text")
    ids = spark.range(0, 800, 4).selectExpr("id - 100 AS a")
    wanted = {r["a"] for r in ids.collect()}
    maybe, others = ([r["doc_id"] for r in side.collect()] for side in jaccard_join.split_texts(texts, ids))
    assert sorted(maybe + others) == list(range(-100, 4900))
    assert wanted <= set(maybe) and len(maybe) < len(wanted) + 20
    maybe, others = jaccard_join.split_texts(texts, ids.limit(0))
    assert (maybe.count(), others.count()) == (0, 5000)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(4)
    for size in (2, 5, 9, 17, 40, 150, 700):
        for _ in range(60):
            one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            gone = int(rng.integers(0, max(1, int(size * 0.2)) + 1))
            other = np.unique(np.r_[one[gone:], rng.integers(0, 2**63, int(rng.integers(0, 3))).astype(np.uint64)])
            common = len(np.intersect1d(one, other))
            if 100 * common >= 80 * (len(one) + len(other) - common) and common < max(len(one), len(other)):
                assert len(np.intersect1d(jaccard_join.index_keys(one, 80), jaccard_join.index_keys(other, 80)))
                counts = [np.frombuffer(jaccard_join.cell_counts(s), dtype=np.uint8).astype(int) for s in (one, other)]
                assert np.abs(counts[0] - counts[1]).sum() <= len(one) + len(other) - 2 * common
                assert jaccard_join.may_link(len(one), jaccard_join.sketch(one), len(other), jaccard_join.sketch(other), 80)


def test_grades_of_unseen_texts(spark):
    # Made-up ratings: one telling word, hidden in ordinary text, decides the grade.
    rows = [(i, f"{prose(i, 60)} {('awful', 'plain', 'splendid')[i % 3]}", i % 3) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = ordinal_quality.train_classifier(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "grade"), 3)
    scored = ordinal_quality.score_documents(table, model).where("_row.doc_id >= 600").select("_row.grade", "expected_grade").collect()
    assert np.mean([round(r["expected_grade"]) == r["grade"] for r in scored]) > 0.95
    assert ordinal_quality.score_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).count() == 1


def test_encoding_equals_the_library():
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=file), piece_encoding.PieceEncoder(*piece_encoding.read_vocabulary(file))
    odd = ["", " ", "     x  y ", "a▁b", "x\x00y\n\n", "中文 \U0001f600!!", "m². (foo) a_b", "=" * 300, "éa", "\tTab\r\n"]
    for text in [*odd, *(t for _, t in texts() if t)]:
        ids = library.encode(text)
        assert own.encode(text) == (",".join(map(str, ids)), library.decode(ids))


def test_rule_counts(documents):
    for r in quality_rules.document_verdicts(documents).collect():
        text = dict(texts())[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    assert quality_rules.keep_good(documents).columns == documents.columns


def test_pages_lose_their_frame(spark):
    # Made-up pages of one template.
    page = lambda i: (f"<html><head><title>t</title></head><body><nav><a href=/>Home {i}</a></nav><div id=main><article><h1>Title&nbsp;{i}</h1>"
                      f"<p class=x>First  <b>bold</b>\n{i}<p>Caf&eacute; &lt;{i}&gt;<script>no()</script></article><div class='comments'><p>me {i}</p>"
                      f"</div></div><footer>&copy; {i}</footer>")
    rows = [(i, f"http://one.example/{i}", page(i)) for i in range(15)] + [(90, None, None), (91, "bad url", ""), (92, "http://two.example", "plain &amp; text")]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nFirst bold {i}\nCafé <{i}>" for i in range(15)} | {90: "", 91: "", 92: "plain & text"}


def test_stop_words_count_only_where_they_are_known(spark):
    text = " ".join(f"слово{i}" for i in range(80))
    rows = [(i, text, lang) for i, lang in enumerate(["ru", None, "en", "en-GB", "el"])]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1, 4]


def extracted(spark, pages):
    """Texts of made-up pages of one host."""
    rows = [(i, f"http://one.example/{i}", html) for i, html in enumerate(pages)]
    found = wrappers.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_templates_of_one_host_are_told_apart(spark):
    kinds = ["article", "article", "article", "div", "main"]
    pages = [f"<html><body><nav><ul><li>Home</ul></nav><{kinds[i % 5]}><h1>Title {i}</h1><p>{prose(i, 30)}</p></{kinds[i % 5]}><footer>f</footer></body></html>"
             for i in range(20)]
    # Replies that are longer than the article do not take its place.
    pages.append(f"<html><body><article><p>{prose(50, 30)}</p></article><div><p>{prose(51, 50)}</p></div></body></html>")
    assert extracted(spark, pages) == [f"Title {i}\n{prose(i, 30)}" for i in range(20)] + [prose(50, 30)]


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title></head><body class='has-sidebar'><div class='no-sidebar'>{}</div></body></html>",
    "<html><head><title>t</title><body class=sidebar><nav>n</nav><div class=content>{}</div><div class=comments><p>me</p></div></body></html>",
    "<html><head><title>t</title></head><body><form id=all><div class='widget'><article>{}</article></div></form><div class=ad>buy</div></body></html>"])
def test_names_do_not_hide_an_article(spark, page):
    content = "<header class='entry-header header'><h1>Title {0}</h1></header><p>{1}</p>"
    if "<article>" not in page:
        content = f"<article>{content}</article>"
    assert extracted(spark, [page.format(content.format(i, prose(i, 30))) for i in range(3)]) == [f"Title {i}\n{prose(i, 30)}" for i in range(3)]


@pytest.mark.parametrize("n", [3, 40])
def test_blocks_that_pages_share_are_template(spark, n):
    notice = ["Read our letter every week.", "Lisez notre lettre chaque semaine."]
    page = lambda i: f"<body><article><h1>Title {i}</h1><p>{prose(i, 30)}</p><p>{notice[i % 3 == 2 and n > 3]}</p></article></body>"
    # One page lacks the notice if there are many, and copies of a page do not make its text a template.
    pages = [page(i) for i in range(n)] + [page(0)] * n + ["<body><article><p>No notice here.</p></article></body>"] * (n > 3)
    expected = [f"Title {i}\n{prose(i, 30)}" for i in [*range(n), *[0] * n]] + ["No notice here."] * (n > 3)
    assert extracted(spark, pages) == expected


def test_near_copies_keep_their_text(spark):
    pages = [f"<body><article><h1>Title</h1><p>{prose(1, 30)}</p><p>{prose(2, 30)}</p><p>Seen {i} times</p></article></body>" for i in range(4)]
    assert extracted(spark, pages) == [f"Title\n{prose(1, 30)}\n{prose(2, 30)}\nSeen {i} times" for i in range(4)]


def test_headings_that_articles_share_stay(spark):
    notice = "".join(f"<p>Notice {k} of this site, on every page.</p>" for k in range(3))
    page = lambda i: f"<body><article><h1>Title {i}</h1><p>{prose(i, 30)}</p><h2>Conclusion</h2><p>{prose(100 + i, 20)}</p>{notice}</article></body>"
    # The last page is shorter than the notices under it.
    pages = [*map(page, range(12)), f"<body><article><p>Short news.</p>{notice}</article></body>"]
    assert extracted(spark, pages) == [f"Title {i}\n{prose(i, 30)}\nConclusion\n{prose(100 + i, 20)}" for i in range(12)] + ["Short news."]


def test_comments_inside_an_article_go(spark):
    page = "<body><article><h1>Title {}</h1><p>{}</p><div class='comment-list'><div class=c><b>Ann</b><p>So true</p></div></div></article></body>"
    assert extracted(spark, [page.format(i, prose(i, 30)) for i in range(2)]) == [f"Title {i}\n{prose(i, 30)}" for i in range(2)]


def common_nodes(ours, theirs):
    """Largest number of matched nodes, by trying every choice."""
    if not ours or not theirs:
        return 0
    (name, mine), (other, yours) = ours[0], theirs[0]
    both = 0
    if name == other:
        deep = isinstance(mine, tuple) and isinstance(yours, tuple)
        both = (1 + common_nodes(mine, yours) if deep else 1 + (mine == yours != 0)) + common_nodes(ours[1:], theirs[1:])
    return max(both, common_nodes(ours[1:], theirs), common_nodes(ours, theirs[1:]))


def test_trees_are_matched_best():
    rng = np.random.default_rng(6)
    tree = lambda depth: tuple(("abc"[rng.integers(3)], tree(depth - 1) if depth and rng.random() < 0.5 else int(rng.integers(3))) for _ in range(rng.integers(1, 5)))
    for _ in range(100):
        ours, theirs = tree(2), tree(2)
        assert wrappers.match_trees(ours, theirs)[0] == common_nodes(ours, theirs)


def test_buckets_waste_least():
    lengths, counts = np.array([1, 2, 5, 6, 9]), np.array([9, 1, 4, 4, 2])
    waste = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
    best = min(waste((a, b, 9)) for a in lengths for b in lengths)
    assert waste(length_buckets.best_boundaries(lengths, counts, 3)) == best


def test_batches_cover_every_token(spark, documents):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Made-up texts without spaces have many tokens, too.
    more = {900: "中文" * 300, 901: "QUJD" * 200}
    table = documents.select("doc_id", "text").union(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    rows = length_buckets.pack_documents(table, max_length=100, buckets=4, token_budget=250).collect()
    covered = Counter()
    for r in rows:
        covered[r["doc_id"]] += r["n_tokens"]
        assert r["n_tokens"] <= r["padded_length"] <= 100 and r["batch_row"] < max(1, 250 // r["padded_length"])
    assert covered == {i: len(library.encode(t)) for i, t in [*texts(), *more.items()] if t and library.encode(t)}
    assert len({(r["padded_length"], r["batch"], r["batch_row"]) for r in rows}) == len(rows)


def test_shared_passages(documents):
    where = {}
    for i, text in texts():
        words = (text or "").encode().split()
        for k in range(len(words) - 49):
            where.setdefault(tuple(words[k:k + 50]), set()).add((i, k))
    expected = {(i, k + j) for places in where.values() if len({i for i, _ in places}) > 1 for i, k in places for j in range(50)}
    rows = repeated_passages.repeated_passages(documents).collect()
    assert {(r["doc_id"], r["first_word"] + j) for r in rows for j in range(r["n_words"])} == expected
    kept = {r["doc_id"]: r["text"] for r in repeated_passages.drop_repeats(documents).collect()}
    assert set(kept) == {i for i, _ in texts()} and kept[5] == "" and kept[4] == dict(texts())[4] and kept[10] == prose(4, 30)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=12)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [None] * 12), (303, [float("nan")] * 12), (350, [0.5] * 12)]
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in
           max_score.nearest_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    valid = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 256).astype(int) for i, v in rows if v and v[0] is not None and v[0] == v[0]}
    for q in (i for i in valid if i % 50 == 0):
        best = sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_sending_only_telling_features_changes_no_weight(spark):
    # Made-up ratings that depend on three words and on nothing else.
    rows = [(i, f"{prose(i, 80)} {('awful', 'plain', 'splendid')[i % 3] if i % 7 else ''}", i % 3) for i in range(500)] + [(500, None, 0), (501, "", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = ordinal_quality.train_classifier(table.select("doc_id", "text"), table.select("doc_id", "grade"), 3)
    order = [r["grade"] for r in table.collect()]
    whole = ordinal_quality.fit_ordinal([ordinal_quality.text_features(t) for _, t, _ in rows], np.array(order), 3)
    assert np.count_nonzero(whole.weights) > 3
    assert model.weights == pytest.approx(whole.weights, abs=1e-6) and model.thresholds == pytest.approx(whole.thresholds, abs=1e-6)


def test_no_ratings_no_opinion(spark):
    table = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, grade int")
    assert not ordinal_quality.train_classifier(table, table.select("doc_id", "grade"), 3).weights.any()


def test_counted_tokens_are_the_encoded_ones(documents):
    counted = {r["doc_id"]: r["n_tokens"] for r in piece_encoding.count_tokens(documents).collect()}
    assert counted == {r["doc_id"]: r["n_tokens"] for r in piece_encoding.encode_documents(documents).collect()}


def test_columns_of_any_name_outlive_the_cut(spark):
    shared = prose(2, 60)
    table = spark.createDataFrame([(1, f"{shared} one", "a", 1), (2, f"two {shared}", "b", 2)], "doc_id long, text string, new_text string, `spans.x` int")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.drop_repeats(table).collect()}
    assert got == {1: (f"{shared} one", "a", 1), 2: ("two ", "b", 2)}
