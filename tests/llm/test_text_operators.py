"""The text operators against brute force, exact round trips and small made-up tables."""

import itertools
import os
import re
import zlib
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartlake.llm import (
    bpe,
    fingerprints,
    html_text,
    jaccard_join,
    line_templates,
    lm_scoring,
    neighbours,
    packing,
    quality,
    token_files,
    toxicity,
)
from chartlake.llm.library_tokens import PieceEncoder, library_ids

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
SCHEMA = "doc_id long, text string, n_words string, rank string"
BASE = " ".join(f"word{i}" for i in range(60))
#: Made up for the tests: nulls, blanks, repeated rows, copies, near copies, odd characters.
TEXTS = [
    None, "", " \n\t ", "one", "Two words", BASE, BASE, BASE.replace("word3 ", "other "), BASE.upper(),
    "a b c d e f g h " * 3, "same line here\nsame line here\n\nlast", "x" * 3000, "É é ́ 　 ΣΑΣ don't I'LL 123 😀",
    "<|endoftext|>  and <|startoftext|>\r\n\r\n end", "#tag $5 *** | & %", " ".join(f"v{i % 7}" for i in range(4000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, BASE, None, "clash")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    t = Tokenizer.from_file(path)
    t.no_padding()
    t.no_truncation()
    return path, lambda text: t.encode(text or "", add_special_tokens=False).ids, t


def test_quality_measures_equal_a_plain_count(docs, empty):
    for r in quality.judged(docs).collect():
        words, lines = WORDS(r.text or ""), [x for x in (r.text or "").split("\n") if WORDS(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality.judged(empty).count() == 0


def test_sketches_are_equal_for_equal_texts_and_merge(docs):
    rows = fingerprints.with_sketch(docs, "text", "sketch").filter("doc_id is not null").orderBy("doc_id").collect()
    assert rows[5].sketch == rows[6].sketch == rows[8].sketch and not rows[0].sketch and rows[3].sketch
    both = fingerprints.with_sketch(docs.filter("doc_id in (5, 9)"), "text", "s").agg(fingerprints.merged(F.col("s")))
    assert set(both.first()[0]) == set(rows[5].sketch) | set(rows[9].sketch)


def test_likeness_of_short_texts_is_exact(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(" ".join(words[i:i + n]), " ".join([*words[i:i + n - 2], "x", "y"]), (n - 6) / (n - 2))
            for n in range(7, 30) for i in range(0, 30, 5)]
    df = spark.createDataFrame(rows, "a string, b string, share double")
    df = fingerprints.with_sketch(fingerprints.with_sketch(df, "a", "x"), "b", "y")
    for r in df.select("share", fingerprints.likeness(F.col("x"), F.col("y")).alias("found")).collect():
        assert r.found == pytest.approx(r.share)


def test_next_row_and_running_total_cross_chunks(spark):
    keys = [*range(0, 3000, 7), 10**6, 10**9]
    df = spark.createDataFrame([(k, k % 11) for k in keys], "k long, v long")
    after = dict(zip(keys, [*keys[1:], keys[0]], strict=True))
    assert {r.k: r.n.k for r in neighbours.with_next_row(df.withColumn("w", F.col("k")), "k", ["k", "v"], "n").select(
        "k", "n").collect()} == after
    sums = dict(zip(keys, itertools.accumulate([0] + [k % 11 for k in keys]), strict=False))
    assert {r.k: r.t for r in neighbours.running_total(df, "k", "v", "t").collect()} == sums


def test_bpe_equals_the_library_and_decodes(docs):
    path, encode, t = tokenizer("byte_bpe_50k.json")
    rows = docs.select("text", bpe.encoded(F.col("text"), path).alias("ids"))
    for r in rows.withColumn("decoded", bpe.decoded(F.col("ids"), path)).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == encode(r.text) and r.decoded == t.decode(ids, skip_special_tokens=False) == (r.text or "")


@pytest.mark.parametrize("values", [
    [], [1], [0] * 100, [1] * 70 + [2**64 - 1] + [9] * 3, [2**63, 5, 2**61, 2**60 - 1], list(range(0, 50000, 13))])
def test_packed_words_round_trip(values):
    values = np.array(values, np.uint64)
    assert (token_files.unpack(token_files.pack(values), len(values)) == values).all()


def test_token_files_hold_every_document(spark, docs, empty, tmp_path):
    path, encode, _ = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "a"), path, end_id=2)
    found = Counter((r.key, bytes(r.ids)) for r in token_files.read_token_files(spark, str(tmp_path / "a")).collect())
    assert found == Counter((r.doc_id, np.array([*encode(r.text), 2], "<u4").tobytes()) for r in docs.collect())
    token_files.write_token_files(empty, str(tmp_path / "b"), path, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_packing_places_every_token_once(docs, empty):
    path, encode, _ = tokenizer("word_bpe_49k.json")
    ids = {r.doc_id: [*encode(r.text), 1] for r in docs.collect()}
    rows = packing.pack(docs.select("doc_id", library_ids(F.col("text"), path, 1).alias("ids"))).collect()
    pieces, rooms = {}, {}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        rooms.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for group, full in [(g, len(ids[k])) for k, g in pieces.items()] + [(g, None) for g in rooms.values()]:
        at = 0
        for start, length in sorted(group):
            assert start == at
            at += length
        assert at == full if full else at <= packing.LENGTH
    assert packing.pack(empty.select("doc_id", F.lit(b"").alias("ids"))).count() == 0


def test_packing_makes_ids_of_few_documents_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(packing, "TEXTS_AT_ONCE", 7)

    @F.pandas_udf("binary")
    def ids(keys: pd.Series) -> pd.Series:
        assert len(keys) <= 7
        return pd.Series([b"\1\0\0\0"] * len(keys))

    docs = spark.range(0, 40, numPartitions=1)
    assert packing.pack(docs.select(F.col("id").alias("doc_id"), ids("id").alias("ids"))).count() == 40


def test_word_encoder_keeps_to_its_store():
    path, encode, _ = tokenizer("word_bpe_49k.json")
    encoder = PieceEncoder(path, max_pieces=6)
    text = "One word, two Words. İs it's 'S don't x5 5x a² ²a ª1 naïve! ǅ, word\x0bword <|endoftext|>a ſt. Ω …x—"
    for _ in range(2):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encode(text)
    # Words are kept together with pieces, not in a second store of the same size.
    assert len(encoder) == 6 and not any(isinstance(x, dict) and "one" in x for x in vars(encoder).values())


def groups_by_brute_force(texts):
    """Set size and least linked position of every text, from all pairs."""
    sets = []
    for t in texts:
        w = WORDS((t or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))
        sets.append({tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(x), g) for i, (x, g) in enumerate(zip(sets, group))}


def test_groups_equal_brute_force(docs, empty):
    found = {r.doc_id: r for r in jaccard_join.near_duplicate_groups(docs).filter("doc_id is not null").collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == groups_by_brute_force(TEXTS)
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_no_link_is_lost_near_the_threshold(spark):
    """Made-up families of edited copies, of 1 to 200 shingles, most of them about 80 % alike."""
    rng = np.random.default_rng(5)
    texts = []
    for size in [5, 6, 8, 9, 10, 12, 13, 14, 17, 20, 24, 30, 45, 70, 120, 204]:
        original = [f"w{size}-{i}" for i in range(size)]
        family = [original] if size % 2 else []
        for _ in range(45):
            # Some copies derive from others, and few new words are in use, so edits recur.
            words = list(family[rng.integers(len(family))] if family and rng.random() < 0.3 else original)
            for _ in range(rng.integers(0, 2 + size // 35)):
                at = rng.integers(len(words))
                words[at:at + rng.integers(0, 2)] = [f"new{rng.integers(6)}"] * rng.integers(0, 3)
            cut = rng.integers(0, 1 + len(words) // 8)
            family.append(words[cut:] if rng.random() < 0.5 else words[:len(words) - cut])
        texts += [" ".join(words) for words in family]
    order = rng.permutation(len(texts))
    texts = [texts[i] for i in order]
    expected = groups_by_brute_force(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert found == expected
    assert 100 < len({g for _, g in expected.values()}) < len(texts) / 2  # both links and lone texts occur


def test_only_texts_that_may_link_are_indexed(spark):
    # Made up: unlike texts that quote one passage; the first two and a copy in capitals are near copies.
    passage = " ".join(f"quoted{i}" for i in range(20))
    texts = [" ".join(f"own{i}-{j}" for j in range(200)) + " " + passage for i in range(30)]
    texts[1] = texts[0].replace("own0-7 ", "other ")
    texts += [texts[0].upper(), passage, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    members = jaccard_join._members(docs)
    found = {r.key for r in members.join(jaccard_join._not_alone(members), "text_id", "left_semi").collect()}
    assert found - {0, 30} == {1, 31} and len(found & {0, 30}) == 1  # one text of equal sets is enough


def test_equal_words_have_equal_hashes():
    text = "Ab ba ab\tÉ é abc\u00a0abc  " + "x" * 300_000 + "\nab"
    words = [w.translate(str.maketrans(ascii_uppercase, ascii_lowercase)) for w in WORDS(text)]
    hashes = jaccard_join.word_hashes(text)
    assert len(hashes) == len(words) and len(set(hashes.tolist())) == len(set(words))
    assert hashes[0] == hashes[2] == hashes[-1] == jaccard_join.word_hashes(" ab")[0]
    assert not len(jaccard_join.word_hashes(None)) and not len(jaccard_join.word_hashes(" \n"))


def test_scores_leave_a_documents_own_words_out(spark):
    df = spark.createDataFrame([(1, "a b a"), (2, "a b"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in lm_scoring.scored(df).collect()}
    # The one other text with words begins with a, and holds two words.
    expected = np.log([1 / 1, 1 / 1, 0.4 * 1 / 2]).sum() / 3
    assert rows[1].score == pytest.approx(expected) and rows[3].score is None and rows[3].n_words == 0


def test_numbers_take_no_more_bytes_than_the_greatest_needs():
    for values, size in (([], 1), ([0], 2), ([3, 255], 3), ([1, 2**16], 7), ([5, 2**64 - 1], 17)):
        values = np.array(values, np.uint64)
        data = lm_scoring._to_planes(values)
        assert len(data) == size and lm_scoring._from_planes(data).tolist() == values.tolist()


def test_scores_equal_brute_force(spark, empty, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BUCKET_WORDS", 100)
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in rng.exponential(6, rng.integers(0, 40))) for _ in range(60)] + ["", None]
    words = [WORDS(t or "") for t in texts]
    single = [Counter(w) for w in words]
    pairs = [Counter(zip(["", *w], w)) for w in words]
    all_single, all_pairs = sum(single, Counter()), sum(pairs, Counter())
    total, begun = sum(map(len, words)), sum(map(bool, words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.scored(df, chunk_words=150).collect()}
    for i, w in enumerate(words):
        score, known = 0.0, 0
        for u, v in zip(["", *w], w):
            paired = all_pairs[u, v] - pairs[i][u, v]
            before = all_single[u] - single[i][u] if u else begun - 1
            known += paired > 0
            score += np.log(paired / before if paired else 0.4 * max(all_single[v] - single[i][v], 0.5) / (total - len(w)))
        assert (found[i].n_words, found[i].n_known_pairs) == (len(w), known)
        assert found[i].score == (pytest.approx(score / len(w)) if w else None)
    assert lm_scoring.scored(empty).count() == 0


def test_boilerplate_goes_and_copies_stay(spark):
    note = "please read page {} of our general terms before you go on"
    rows = [(i, f"first thing {chr(97 + i) * 5} said\n{note.format(i)}\nlast thing {chr(97 + i) * 4} done") for i in range(8)]
    rows += [(100 + i, "copied text of one document\nwith a second line in it") for i in range(6)] + [(200, None), (201, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for r in line_templates.without_boilerplate(df).collect():
        before = dict(rows)[r.doc_id]
        assert r.n_dropped_lines == (r.doc_id < 8)
        assert r.text == (before if r.doc_id >= 8 else "\n".join(before.split("\n")[::2]))


def test_boilerplate_shared_by_documents_with_copies_goes(spark):
    # Made up: every text holds the same two lines, one of them three times; one text has many copies.
    own = {i: " ".join(f"{chr(97 + i)}{chr(97 + j)}{w}" for j in range(20) for w in ("ba", "co")) for i in range(8)}
    shared = ["advertisement, read on below", "all rights reserved by the publisher"]
    rows = [(i, "\n".join([shared[0], own[i % 100], shared[0], shared[1], shared[0]])) for i in [*range(8), *range(100, 900, 100)]]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.text, r.n_dropped_lines) for r in line_templates.without_boilerplate(df).collect()} == {
        (text, 4) for text in own.values()}


def test_templates_that_share_a_leaf_all_go(spark):
    # Made up: two notes and an ordinary line begin with the same words and are equally long.
    names = ["anna", "bert", "cleo", "dora", "emil", "finn"]
    notes = ["this page is kept by {} for all our members", "this page is sold to {} under the old terms"]
    plain = "this page is {0}a {0}b {0}c {0}d {0}e {0}f {0}g"
    rows = [(i, "\n".join([" ".join(f"{name}{chr(97 + j)}" for j in range(20)), *(n.format(name) for n in notes),
                           plain.format(name)])) for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for r in line_templates.without_boilerplate(df).collect():
        lines = dict(rows)[r.doc_id].split("\n")
        assert (r.text, r.n_dropped_lines) == (f"{lines[0]}\n{lines[3]}", 2)


def test_ordinary_sentences_with_equal_beginnings_stay(spark):
    # Made up: what different people write about different things.
    ends = ["surprise", "mistake", "tuesday", "party"]
    rows = [(i, f"{end} {end}a {end}b {end}c\nit was a {end}\ni do not think that {who} knew\nthere is no {end} in this house")
            for i, (end, who) in enumerate(zip(ends, ["he", "she", "we", "they"]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in line_templates.without_boilerplate(df).collect()} == set(rows)


@pytest.mark.parametrize("inner", [
    "<p>one two</p><svg-icon name='x'></svg-icon><p>three</p>", "<p>one <svg width='1'/>two</p><p>three</p>",
    "<p title=it's>one two</p><p>three</p><p title=it's></p>", "<p title='a > b'>one two</p><p class=\"x'y\">three</p>",
    "<h2 id='related-work'>one two</h2><section id='side-effects'>three</section>",
    "<h2 id='search'>one two</h2><p class='notice'>three</p><div id='reader-comments'>no</div><svg><text>no</text></svg>",
])
def test_main_text_is_not_lost_to_names_and_quotes(inner):
    assert html_text.main_text(f"<body><nav>menu</nav><article>{inner}</article></body>", {}) == "one two\nthree"


def test_main_text_without_boilerplate():
    page = ("<html><head><title>No</title><script>var a='<p>no</p>'</script></head><body><nav><a>menu</a></nav>"
            "<article><h1>Head &amp; line</h1><p>One <b>two</b>\n three<br>four<p>five"
            "<div class='comments'><p>reader said no</p></div></article><footer>no</footer></body>")
    weights = html_text.weights_of(html_text.tally(page))
    assert html_text.main_text(page, weights) == "Head & line\nOne two three four\nfive"
    assert html_text.main_text(None, weights) == html_text.main_text("", weights) == ""


MENU = "<div><ul>" + "<li><a>one</a></li>" * 9 + "</ul></div>"


def test_main_text_keeps_both_ends_of_an_article():
    inner = ("<p>Short lead</p><div class='advert'>{}</div><p>{}</p><ul><li>first</li><li>last</li></ul>"
             "<p>Source: <a>Reuters</a></p>").format("buy this now " * 30, "long text " * 20)
    page = f"<html><body><nav>{MENU}</nav>{MENU}<article>{inner}</article>{MENU}</body></html>"
    weights = html_text.weights_of(html_text.tally(page))
    expected = ["Short lead", ("long text " * 20).strip(), "first", "last", "Source: Reuters"]
    assert html_text.main_text(page, weights).split("\n") == expected


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'><article>{}</article></body>",
    "<body><div id='page' class='has-sidebar'><article>{}</article><div class='sidebar'>no</div></div></body>",
    "<body><div class='has-sidebar'>{}<div class='sidebar'>no</div></div></body>",
    "<body><article class='post category-social'>{}</article></body>",
    "<html><head><title>no</title><meta charset='utf-8'><body><article>{}</article></body>"])
def test_wrappers_and_an_open_head_do_not_silence_a_page(page):
    assert html_text.main_text(page.format("<p>One two three four five six</p>"), {}) == "One two three four five six"


def test_toxicity_is_learnt_from_labels(spark, empty):
    # Made-up insults in made-up sentences; each third document is marked.
    rows = [(i, f"the {'blorg' if i % 3 == 0 else 'fine'} day number{chr(97 + i % 26)} went on and on") for i in range(240)]
    df = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = df.filter("doc_id < 180").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(df, labels)
    scores = {r.doc_id: r.s for r in df.select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(180, 240)) and scores[900] < 0.5
    none = toxicity.fit(empty, labels)
    assert df.select(toxicity.score(F.col("text"), none).alias("s")).agg(F.max("s")).first()[0] < 0.5


def test_scoring_gathers_few_documents_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TEXTS_AT_ONCE", 7)

    @F.pandas_udf("string")
    def text(keys: pd.Series) -> pd.Series:
        assert len(keys) <= 7
        return keys.map("a b {}".format)

    docs = spark.range(0, 40, numPartitions=1)
    assert lm_scoring.scored(docs.select(F.col("id").alias("doc_id"), text("id").alias("text"))).count() == 40


def test_grouping_near_duplicates_takes_few_documents_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TEXTS_AT_ONCE", 7)

    @F.pandas_udf("string")
    def text(keys: pd.Series) -> pd.Series:
        assert len(keys) <= 7
        return (keys // 2).map("a b c d e {}".format)

    docs = spark.range(0, 40, numPartitions=1)
    groups = jaccard_join.near_duplicate_groups(docs.select(F.col("id").alias("doc_id"), text("id").alias("text")))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 for i in range(40)}
