"""Operators on texts against brute force, round trips and held-out accuracy."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from siftwork.llm import jaccard, language, pages, pieces, repeats, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, n_words string"


def passages(seed, count=160):
    """Made-up texts from few words, with copies, near copies and shared passages."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    text = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    shared, base, out = text(35), text(120), []
    for i in range(count):
        t = text(rnd.choice([0, 1, 3, 30, 80, 200]))
        if i % 5 == 1:
            at = rnd.randint(0, len(t))
            t = t[:at] + shared + t[at:]
        elif i % 5 == 2:
            t = list(base)
            for _ in range(rnd.randint(0, 4)):
                t[rnd.randrange(len(t))] = rnd.choice(vocabulary)
        elif i % 5 == 3:
            t = t[:15] * 5
        out.append((i, rnd.choice([" ", "\n", " \t "]).join(t)))
    return out + [(900, None), (901, ""), (902, " \n "), (903, " x"), (904, out[2][1])]


def test_word_codes_follow_the_words():
    texts = ["a b\tA", None, "", "b", " \x0b\x0c a b "]
    codes, at, edges = words.word_codes(pa.array(texts))
    assert at.tolist() == [0, 3, 3, 3, 4, 5]
    assert codes[1] == codes[3] and len(set(codes.tolist())) == 4
    low, _, _ = words.word_codes(pa.array(texts), lower=True)
    assert low[0] == low[2]


def test_suffix_links_give_matching_statistics():
    rnd = random.Random(4)
    text = [rnd.randint(0, 2) for _ in range(200)]
    want = []
    for end in range(1, len(text) + 1):
        want.append(max((n for n in range(end) if any(
            text[e - n:e] == text[end - n:end] for e in range(n, end))), default=0))
    assert repeats.earlier_suffixes(text) == want


def removed(rows, window):
    seen, out = {}, {}
    for i, text in sorted(rows):
        w = WORD.findall(text or "")
        gone = [False] * len(w)
        for s in range(len(w) - window + 1):
            run = tuple(w[s:s + window])
            if run in seen:
                gone[s:s + window] = [True] * window
            seen.setdefault(run, (i, s))
        out[i] = (" ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone))
    return out


def test_repeats_are_removed_as_by_brute_force(spark, monkeypatch):
    rows = passages(1)
    given = spark.createDataFrame([(*r, "old") for r in rows], SCHEMA).repartition(5)
    for hot in (5000, 3):  # the second splits frequent anchors
        monkeypatch.setattr(repeats, "HOT_COUNT", hot)
        got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"])
               for r in repeats.remove_repeats(given).collect()}
        assert got == removed(rows, 20)


def test_repeated_rows_and_texts_without_repeats_stay(spark):
    text = " ".join(f"v{i}" for i in range(40))
    rows = [(1, text, ""), (1, text, ""), (2, "a  b", ""), (None, text, "")]
    got = [(r["doc_id"], r["text"], r["n_removed"]) for r in repeats.remove_repeats(
        spark.createDataFrame(rows, SCHEMA), rejoin=False).collect()]
    assert sorted(got, key=str) == sorted([(1, text, 0), (1, text, 0), (2, "a  b", 0), (None, "", 40)],
                                          key=str)
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def similar(rows, percent=80):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").translate(fold))
        sets[i] = {tuple(w[s:s + 5]) for s in range(len(w) - 4)} or ({tuple(w)} if w else set())
    low = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    count = collections.Counter(i for pair in links for i in pair)
    return {i: (len(sets[i]), low[i], count[i]) for i in sets}


def test_similar_documents_are_grouped_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 12)  # so that large groups are split
    monkeypatch.setattr(jaccard, "LEAF", 4)
    rows = passages(2)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in jaccard.near_duplicates(
        spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()}
    assert got == similar(rows)


def test_texts_that_share_a_template_are_not_compared_as_one_group(spark):
    # made up for the test: a common frame around words of each text's own, and a few near copies
    frame = " ".join(f"frame{i}" for i in range(110))
    rows = [(i, 0, f"{frame} " + " ".join(f"own{i}x{j}" for j in range(85))) for i in range(1500)]
    rows += [(5000 + i, 0, f"{rows[i][2]} more") for i in range(0, 1500, 100)]
    bands = jaccard.band_count(0.8, 1e-9)
    signed = spark.createDataFrame(rows, "doc_id bigint, mark bigint, text string").mapInArrow(
        jaccard._signatures(5, bands), jaccard.SIGNED)
    groups = jaccard.candidate_groups(signed, jaccard.sketch_distance(bands, 0.8, 1e-9)).collect()
    group = {r["doc_id"]: r["group"] for r in groups}
    assert all(group[i] == group[5000 + i] for i in range(0, 1500, 100))
    assert max(collections.Counter(group.values()).values()) <= 24


def test_sketches_are_linked_as_by_brute_force():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 2**63, (12, 2), dtype=np.uint64)
    sketches = base[rng.integers(0, 12, 200)] ^ (np.uint64(1) << rng.integers(0, 63, (200, 2), dtype=np.uint64))
    near = np.bitwise_count(sketches[:, None] ^ sketches[None]).sum(axis=2) <= 3
    low = np.arange(200)
    for _ in range(200):
        low = np.where(near, low[None], 200).min(axis=1)
    assert (jaccard.sketch_links(sketches, 3) == low).all()


def test_similarity_of_odd_rows(spark):
    rows = [(None, "a b", ""), (4, "a b", ""), (4, "a b", ""), (3, "A b", ""), (9, None, "")]
    got = [tuple(r) for r in jaccard.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(None, 1, None, 0), (4, 1, 3, 1), (4, 1, 3, 1), (3, 1, 3, 1),
                                       (9, 0, 9, 0)],
                                          key=str)
    assert jaccard.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signature_tree_loses_no_link():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 150, dtype=np.uint64)
    sets = [np.unique(np.r_[rng.permutation(base)[:rng.integers(100, 150)],
                            rng.integers(0, 2**63, rng.integers(0, 40), dtype=np.uint64)])
            for _ in range(150)] + [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in range(1, 60)]
    ids = np.arange(len(sets))
    least, links = jaccard.linked(sets, ids, 80)
    low, count = ids.copy(), np.zeros(len(ids), int)
    for again in range(5):
        for a in ids:
            for b in ids[:a]:
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    low[a] = low[b] = min(low[a], low[b])
                    count[[a, b]] += not again
    assert (least.tolist(), links.tolist()) == (low.tolist(), count.tolist())


def test_language_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = language.Gru(3, 2, rng)
    net.weights = [w.astype(np.float64) for w in net.weights]
    symbols, d = rng.integers(60, 64, (5, 4)), rng.standard_normal((5, 2, 4))
    loss = lambda: sum((d[t] * (net.weights[2] @ k[-1])).sum() for t, k in enumerate(net.remember(symbols)))
    for w, g in zip(net.weights, net.gradients(symbols, net.remember(symbols), d)):
        for _ in range(6):
            i = int(rng.integers(w.shape[0])), int(rng.integers(60, 64) if w.shape[1] == 256
                                                   else rng.integers(w.shape[1]))
            kept = w[i]
            w[i] = kept + 1e-5
            up = loss()
            w[i] = kept - 1e-5
            down, w[i] = loss(), kept
            assert math.isclose((up - down) / 2e-5, g[i], rel_tol=1e-3, abs_tol=1e-5)


def test_languages_of_held_out_texts(spark):
    # made-up languages that differ in their syllables
    rnd = random.Random(6)
    kinds = {"aa": ["ka", "lo", "mi ", "tu"], "bb": ["sch", "en ", "ü", "ber"], "cc": ["lo", "ka ", "ñe", "ci"]}
    rows = [(i, "".join(rnd.choice(kinds[k]) for _ in range(rnd.randint(20, 200))), k)
            for i in range(240) for k in [rnd.choice(sorted(kinds))]]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(df.where("doc_id % 4 <> 0"), steps=150)
    odd = spark.createDataFrame([(900, None, None), (901, "12 ?!", "aa"), (902, "", "aa")], df.schema)
    got = {r["doc_id"]: r for r in language.identify(df.union(odd), model).collect()}
    held = [i for i, *_ in rows if i % 4 == 0]
    assert np.mean([got[i]["lang_pred"] == got[i]["lang"] for i in held]) >= 0.95
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    nothing = language.fit(df.where("false"))
    assert language.identify(df, nothing).select("lang_pred").distinct().count() == 1


def test_page_text(spark):
    # made-up pages
    article = "<article class='post'><h1>Head &amp; line</h1><p>one<p>t<b>w</b>o<br>three" \
              "<div class='comments'>no</div><aside>no</aside></article>"
    menu = "<ul><li>Home and more here</li><li>About us all now</li></ul>"
    pages_ = [(1, "http://h/1", f"<html><head><title>t</title></head><body><nav>x</nav>{article}<footer>f"),
              (2, "http://h/2", None), (3, None, ""),
              (4, "http://h/4", "<p>&nbsp;a &lt;b&gt;</p><script>var p='<p>'</script>")]
    pages_ += [(10 + i, f"http://plain/{i}", f"<body>{menu}<p>only page {i} says so</p></body>") for i in range(6)]
    got = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(
        pages_, "page_id bigint, url string, html string")).collect()}
    assert got[1] == "Head & line one two three"
    assert (got[2], got[3], got[4]) == ("", "", "a <b>")
    assert [got[10 + i] for i in range(6)] == [f"only page {i} says so" for i in range(6)]


@pytest.mark.parametrize("html,text", [
    # made-up pages
    ("<div class='site has-sidebar'><article>one <b>two</b></article><div class='sidebar'>no</div></div>", "one two"),
    ("<a href='#c'>Skip</a><form id='page'><nav>no</nav><article>in a form around the page</article></form>", "in a form around the page"),
    ("<article class='post comments-open'><p>text<div class='comments'><article>me too</article></div></article>", "text"),
    ("<div class='ads-wrapper'><main>main</main><div class='related'><article>card</article></div></div>", "main"),
    ("<div class='related'><article>card</article></div><p>an article without any mark</p>", "an article without any mark"),
    ("<form><p>page-wide form without marks</p><div class='newsletter'>no</div></form>", "page-wide form without marks"),
    ("<article>a<![foo[x]]>b<![if !IE]>c<![endif]></article>", "abc"),
    ("<article><p class='notice'>no<ul><li>yes</ul><p>more</article>", "yes more"),
    ("<aside><article>no</article></aside>", ""), ("<article></article><p>menu", "")])
def test_articles_in_ordinary_markup(html, text):
    assert " ".join("".join((page := pages.PageText(html)).main or page.rest * (not page.marked)).split()) == text


def test_parsing_time_grows_with_the_page():
    import time

    def took(n):
        start = time.process_time()
        pages.PageText("<div>" * n + "text</b></i></li>" * n + "<span>" * n + "<p>x" * n)
        return time.process_time() - start
    took(1000)
    assert took(40_000) < 12 * took(8_000)


def test_pages_that_share_a_run():
    got = pages.sharing_pages([list("abcx"), list("yabc"), list("abc"), list("abd"), [], list("abcabc")], 3)
    assert got.tolist() == [4, 1, 0, 0, 1, 4, 0, 0, 4, 0, 0, 1, 0, 0, 4, 1, 1, 4, 0, 0]
    assert pages.sharing_pages([[], []], 3).tolist() == []


def test_pages_without_marks_lose_what_the_host_repeats_and_nothing_else(spark, monkeypatch):
    # made-up pages
    rnd = random.Random(8)
    prose = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    notice, copied = prose(35), [prose(150), prose(20)]
    pages_, want = [], {}
    for i in range(40):
        own = [f"{prose(9)} at the end of the day {prose(9)}", prose(12)] if i % 4 else copied
        end = prose(3)
        pages_.append((i, f"http://h/{i}", "<body><p>Read more</p>" + "".join(f"<p>{p}</p>" for p in own)
                       + f"<div>{end} {notice}</div><p>All rights</p></body>"))
        want[i] = " ".join([*own, end])
    df = spark.createDataFrame(pages_, "page_id bigint, url string, html string")
    for most in (2000, 15):  # the second splits the host
        monkeypatch.setattr(pages, "HOST_PAGES", most)
        assert {r["page_id"]: r["text"] for r in pages.main_text(df).collect()} == want


def test_marked_articles_lose_a_notice_that_the_host_also_shows_around_articles(spark, monkeypatch):
    # made-up pages
    rnd = random.Random(9)
    prose = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    notice, quoted, teaser = prose(40), prose(40), prose(40)
    rows, want = [], {}
    for i in range(24):
        own = f"{prose(12)} {quoted} {teaser if i == 0 else prose(5)}"
        inside, around = (f"<p>{notice}</p>", "") if i % 2 else ("", f"<div class='notice'>{notice}</div>")
        rows.append((i, f"http://h/{i}", f"<body>{around}<article><p>{own}</p>{inside}<p>End</p></article>"
                                         f"<aside><p>{teaser}</p><p>End</p></aside></body>"))
        want[i] = f"{own} End"
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for most in (2000, 12):  # the second splits the host
        monkeypatch.setattr(pages, "HOST_PAGES", most)
        assert {r["page_id"]: r["text"] for r in pages.main_text(df).collect()} == want


def test_segmentations_are_distinct_and_decode_to_the_text():
    vocab = pieces.Vocabulary(pieces.default_model())
    texts = ["Hello  world\nab ▁x é 漢字 \U0001F600\t\r\n end ", "", "a", " x", "the " * 300, "\n\n"]
    got = list(pieces.sample_segmentations(vocab, texts, np.arange(6, dtype=np.uint64), 4))
    for text, found in zip(texts, got):
        assert len({tuple(ids.tolist()) for ids, _, _ in found}) == len(found)
        assert all(pieces.decode(vocab, ids) == text for ids, _, _ in found)
    again = list(pieces.sample_segmentations(vocab, texts[::-1], np.arange(6, dtype=np.uint64)[::-1], 4))
    assert [[ids.tolist() for ids, _, _ in f] for f in again[::-1]] == [
        [ids.tolist() for ids, _, _ in f] for f in got]


def all_paths(lattice, start, stop, log_p=0.0):
    """Every segmentation of a unit with its log probability."""
    if start == stop:
        yield (), log_p
        return
    for chance, size, piece in lattice.edges(start):
        for rest, p in all_paths(lattice, start + size, stop, log_p + math.log(chance)):
            yield (piece, *rest), p


def test_segmentations_are_sampled_without_replacement():
    vocab = pieces.Vocabulary(pieces.default_model(), sharpness=0.3)
    unit = np.frombuffer(b" the", np.uint8)
    lattice = pieces.Lattice(vocab, unit, np.array([0]), np.array([4]))
    chance = {ids: math.exp(p) for ids, p in all_paths(lattice, 0, 4)}
    assert math.isclose(sum(chance.values()), 1, rel_tol=1e-6)
    count, first, both = 6000, collections.Counter(), collections.Counter()
    for found in pieces.sample_segmentations(vocab, ["the"] * count, np.arange(count, dtype=np.uint64), 2):
        first[tuple(found[0][0].tolist())] += 1
        both.update(tuple(ids.tolist()) for ids, _, _ in found)
    for ids, p in chance.items():
        second = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert abs(first[ids] / count - p) < 0.025
        assert abs(both[ids] / count - p - second) < 0.025


def test_encoding_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "a b", "x"), (None, "a b", None)], SCHEMA)
    got = [(r["doc_id"], r["segmentations"]) for r in pieces.encode_samples(df).collect()]
    assert [s is None for _, s in got] == [True, False, False, False]
    assert pieces.encode_samples(df.where("false")).count() == 0


def test_inclusion_chances_weigh_samples_without_bias():
    vocab = pieces.Vocabulary(pieces.default_model(), sharpness=0.3)
    for text, samples in (("the", 2), ("there", 3)):
        count = 6000
        totals = np.array([sum(np.exp(p - chance) for _, p, chance in found) for found in
                           pieces.sample_segmentations(vocab, [text] * count, np.arange(count, dtype=np.uint64), samples)])
        assert abs(totals.mean() - 1) < 5 * totals.std() / count ** 0.5


def test_indented_short_lines_are_sampled_without_listing_all_segmentations():
    import time

    vocab, start = pieces.Vocabulary(pieces.default_model()), time.process_time()
    texts = [" " * 16 + "return"] * 5 + [" " * 20 + "break"] * 20
    for text, found in zip(texts, pieces.sample_segmentations(vocab, texts, np.arange(25, dtype=np.uint64), 8)):
        assert len({tuple(ids) for ids, _, _ in found}) == 8
        assert all(pieces.decode(vocab, ids) == text for ids, _, _ in found)
    assert time.process_time() - start < 2


def test_pieces_are_decoded_alike_in_any_number_at_once(spark, monkeypatch):
    vocab, texts = pieces.Vocabulary(pieces.default_model()), ["some words", None, "", "x" * 50, None, "é 漢字"]
    rows = pa.array([None if t is None else next(pieces.sample_segmentations(
        vocab, [t], np.zeros(1, np.uint64), 1))[0][0] for t in ["cut off", *texts]], pa.list_(pa.int32()))
    for most in (1, 7, 1 << 18):
        monkeypatch.setattr(pieces, "DECODED_PIECES", most)
        assert next(pieces.decoder().func(iter([rows[1:]]))).to_pylist() == texts


def test_a_table_of_pieces_is_decoded(spark):
    rows = [(1, "Für 你好\n  \x07 end"), (2, ""), (3, None), (4, " lead")]
    coded = pieces.encode_samples(spark.createDataFrame(rows, "doc_id long, text string"))
    got = coded.select("doc_id", "text", pieces.decoder()(coded["segmentations"][0]["pieces"]).alias("again"))
    assert sorted((r.doc_id, r.again) for r in got.collect()) == sorted(rows)


def test_a_language_of_copies_is_learned_and_predicted(spark):
    rnd = np.random.default_rng(4)
    rows = [("ja nein und oder " * 8, "de")] * 3000
    rows += [(" ".join(rnd.choice(["the", "of", "with", "when", "why"], 30)), "en") for _ in range(1500)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = language.identify(docs, language.fit(docs, rows=200)).groupBy("lang", "lang_pred").count().collect()
    assert {(r.lang, r.lang_pred) for r in found} == {("de", "de"), ("en", "en")}
    copies = docs.where("lang = 'de'")
    assert language.identify(copies, language.fit(copies)).where("lang_pred <> 'de'").count() == 0


def test_repeats_keep_columns_of_any_name(spark):
    row = (1, "some text", 5, "b", 7, 8)
    docs = spark.createDataFrame([row], "doc_id long, text string, place int, runs string, copy int, row_key int")
    assert tuple(repeats.remove_repeats(docs).first())[:6] == row
