"""Corpus operators against plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratemart.llm import (
    decontamination,
    fingerprints,
    line_duplicates,
    near_duplicates,
    packing,
    page_text,
    quality,
    repeated_passages,
    tokenization,
    toxicity,
)
from ratemart.llm.common import mixed, word_codes
from ratemart.llm.components import connected_groups
from ratemart.llm.fm_index import FmIndex
from ratemart.llm.linking import bucket_pairs, linked_groups, with_texts

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


BASE = prose(1, 120)
#: Null and empty texts, null and repeated ids, repeated rows, marks only, wide characters, one long text.
ROWS = [
    (1, BASE),
    (2, BASE.replace(BASE.split()[60], "changed", 1)),
    (3, BASE),
    (3, BASE),
    (4, None),
    (5, ""),
    (6, "!!! ???"),
    (7, "été  日本語\n\n x \n y. it's <|endoftext|> ok"),
    (8, prose(2, 40) + "\n" + prose(3, 30) + "\n" + prose(4, 9)),
    (8, prose(5, 40)),
    (9, prose(3, 30) + "\n" + prose(6, 30)),
    (None, prose(7, 30)),
    (10, prose(8, 9000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 0, "x") for r in ROWS], "doc_id bigint, text string, n_words int, row string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, n_words int, row string")


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoder_gives_the_tokenizers_ids(name):
    encoder = tokenization.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), slot_bits=6)
    texts = [t for _, t in ROWS] + ["a  b", " \n\n W", "90's ,'s", "a\x1cb \x1cd", "é.ü,×. ÷.", "a \n \n b "]
    for _ in range(2):  # the second time from the table of known pieces
        for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_boundaries_round_trip():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 3000, 500))
    code = tokenization.EliasFano.of(ends)
    assert code.values().tolist() == ends.tolist() == [code.select(i) for i in range(500)]


def test_shards_hold_every_document(spark, docs, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[0])
    tokenizer = Tokenizer.from_file(path)
    tokenization.write_shards(docs, path, 2, str(tmp_path / "a"), chunk_ids=100)
    got = sorted(tokenization.read_shards(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    want = [(d, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")) for d, t in ROWS]
    assert sorted((r.n_tokens, r.ids_crc32) for r in got) == sorted((len(i), zlib.crc32(i.tobytes())) for _, i in want)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 3, 4, 5, 6, 7, 8, 8, 9, 10]
    tokenization.write_shards(empty, path, 2, str(tmp_path / "b"))
    assert tokenization.read_shards(spark, str(tmp_path / "b")).count() == 0


def test_packing_places_every_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[1])
    rows = packing.pack_documents(docs, path, 1, size=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in map(sorted, sequences.values()):
        assert [o for o, _ in pieces] == np.cumsum([0, *[n for _, n in pieces]])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 64
    ids = Tokenizer.from_file(path)
    assert sum(r.length for r in rows) == sum(len(ids.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in ROWS)
    assert packing.pack_documents(empty, path, 1).count() == 0


def test_best_fit_takes_the_tightest_window():
    window, offset, n = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert (window.tolist(), offset.tolist(), n) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8], 2)


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(1)
    codes = np.append(rng.integers(0, 4, 400), 0)
    phrases = np.array([[1, 2, 3], [2, 2, 0], [3, 0, 0]])
    lengths = np.array([3, 2, 1])
    owner, at = FmIndex(codes, 4).locate(*FmIndex(codes, 4).search(phrases, lengths))
    want = [(p, i) for p in range(3) for i in range(401) if codes[i : i + lengths[p]].tolist() == phrases[p, : lengths[p]].tolist()]
    assert sorted(zip(owner.tolist(), at.tolist(), strict=True)) == want


def test_benchmark_passages_are_found_and_cut(spark, docs, empty):
    words = BASE.split()
    items = [(1, " ".join(words[20:40]).upper()), (2, prose(99, 20)), (3, None), (4, "!"), (5, prose(4, 9))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for size in (16 << 20, 60):  # in one block and in several
        found = {r.doc_id: r for r in decontamination.leak_report(decontamination.find_passages(docs, benchmark, block_bytes=size)).collect()}
        assert (found[1].n_hit, found[1].n_items, found[8].n_hit > 0 or found[8].contaminated) == (20, 1, found[8].contaminated)
        assert found[1].items_sha256 == hashlib.sha256(b"1").hexdigest()
        assert (found[4].n_words, found[4].n_hit, found[4].contaminated) == (0, 0, False)
    cut = decontamination.cut_passages(docs, benchmark)
    assert cut.columns == docs.columns
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1].split() == words[:20] + words[40:] and texts[4] is None and texts[10] == ROWS[-1][1]
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0
    assert decontamination.cut_passages(empty, benchmark).count() == 0


def test_places_of_words_are_those_of_the_search():
    text = "Été, The QUICK-brown\tfox_9 日本 x"
    assert [m[0].encode().lower() for m in decontamination.WORD.finditer(text)] == decontamination.words_of(text)
    assert decontamination._cut(text, [{"first": 1, "end": 3}]) == "Été, \n-brown\tfox_9 日本 x"


def test_near_duplicates_share_a_class(docs, empty):
    classes = {(r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert classes == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 7), (8, 8), (9, 9), (None, None), (10, 10)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 4, 6, 7, 8, 8, 9, None, 10]))
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_every_link_in_a_bucket_is_found(spark):
    # All meet in one bucket, but only numbers with equal remainders are alike.
    nodes = spark.createDataFrame([(i, [7]) for i in range(60)], "node bigint, buckets array<bigint>")
    groups = linked_groups(nodes, lambda met: met.selectExpr("node", "node % 20 as text"), lambda pairs, texts: with_texts(pairs, texts).where("x = y").select("a", "b"))
    assert {r.node: r.root for r in groups.collect()} == {i: i % 20 for i in range(60)}


def test_a_group_of_copies_gives_few_pairs():
    first, second, more = bucket_pairs(np.zeros(5000, np.int64), np.arange(5000), 1)
    assert len(first) == 4999 and more and set(first) | set(second) == set(range(5000))
    assert len(bucket_pairs(np.zeros(5000, np.int64), np.zeros(5000, np.int64), 8)[0]) == 0


def test_signatures_estimate_the_similarity():
    a, b = (near_duplicates.weighted_shingles(" ".join(prose(1, 400).split()[k : k + 350])) for k in (0, 40))
    table = near_duplicates.signatures([a, b], 2000) & np.uint64(0xFFFFFFFF)
    exact = near_duplicates.probability_jaccard(a, b)
    assert abs(np.mean(table[0] == table[1]) - exact) < 0.05
    assert exact == pytest.approx(len(np.intersect1d(a[0], b[0])) / len(np.union1d(a[0], b[0])), abs=0.01)


def test_groups_follow_chains_of_links(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (5, 4)]
    roots = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a int, b int")).collect()}
    assert roots == {**dict.fromkeys(range(1, 31), 1), **dict.fromkeys(range(100, 140), 100)}


def test_repeated_lines_stay_once(docs, empty):
    out = line_duplicates.drop_repeated_lines(docs)
    texts = {}
    for r in out.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert out.columns == docs.columns
    assert texts[1] == [BASE] and texts[3] == ["", ""] and texts[4] == [None] and texts[6] == ["!!! ???"]
    assert texts[9] == [prose(6, 30)]
    assert line_duplicates.drop_repeated_lines(empty).count() == 0


def test_lines_with_a_replaced_word_meet():
    near, met = line_duplicates.near_lines(0.8), 0
    for k in range(100):
        words = prose(k, 20).encode().split()
        hashes = line_duplicates.simhashes([words, [*words[:9], b"other", *words[10:]]])
        values = {"length": np.array([100, 100])} | {c: hashes[:, n].view(np.int64) for n, c in enumerate(line_duplicates.HASHES)}
        same_block = (hashes[0].view(np.uint16) == hashes[1].view(np.uint16)).any()
        met += same_block and near(values, np.array([0]), np.array([1]))[0]
    assert met > 90


def test_long_lines_count_every_word_once():
    words = [b"w%d" % i for i in range(700)]
    code = word_codes(words) + np.uint64(1)
    hashes = line_duplicates.simhashes([words * 2 + words[:9], [b"a"]])
    for k in range(line_duplicates.WORDS):
        bits = np.unpackbits(mixed(code + np.uint64(k << 32)).view(np.uint8).reshape(-1, 8), axis=1)
        assert (np.packbits(2 * bits.sum(axis=0) > len(words)).view(np.uint64) == hashes[0, k]).all()


def test_lines_of_other_lengths_are_not_near():
    values = {"length": np.array([100, 10, 99])} | {c: np.zeros(3, np.int64) for c in line_duplicates.HASHES}
    assert line_duplicates.near_lines(0.8)(values, np.array([0, 0]), np.array([1, 2])).tolist() == [False, True]


def test_one_edit_in_five_letters_is_similar_enough():
    assert line_duplicates.similar_lines("abcde", "abcdx", 0.8)
    assert not line_duplicates.similar_lines("abcd", "abcx", 0.8)


def test_edit_distance_equals_the_plain_matrix():
    dice = random.Random(2)
    for _ in range(500):
        x, y = ("".join(dice.choice("ab é日") for _ in range(dice.randint(0, 9))) for _ in range(2))
        row = list(range(len(y) + 1))
        for i, a in enumerate(x, 1):
            last, row = row, [i]
            for j, b in enumerate(y, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        assert line_duplicates.edit_distance(x, y) == row[-1]
        for similarity in (0.5, 0.8):
            assert line_duplicates.similar_lines(x, y, similarity) == (row[-1] <= int(max(len(x), len(y)) * (1 - similarity) + 1e-6))


def test_repeated_passages_match_a_plain_search(docs, empty):
    def least(d):
        return -(1 << 63) if d is None else d

    first = {}
    for d, t in ROWS:
        b = (t or "").encode()
        for i in range(len(b) - 49):
            first[b[i : i + 50]] = min(first.get(b[i : i + 50], 1 << 62), least(d))
    want = []
    for d, t in ROWS:
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 49):
            gone[i : i + 50] |= first[b[i : i + 50]] < least(d)
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        want.append((least(d), len(b), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = [(least(r.doc_id), r.n_bytes, r.n_removed, r.kept_sha256) for r in repeated_passages.cut_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert repeated_passages.cut_repeats(empty).count() == 0


def test_fingerprints_follow_edits(docs, empty):
    rows = fingerprints.edited_fingerprints(docs).collect()
    assert len(rows) == len(ROWS)
    by_text = {}
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    for r in rows:
        by_text.setdefault(r.doc_id, r)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert by_text[1].fingerprint == by_text[3].fingerprint != by_text[2].fingerprint
    assert by_text[1].near_next > 0.7 and by_text[4].near_next == 1
    last, first = ordered[-1][1], ordered[0][1]
    half = len(last) // 2
    assert by_text[10].edited_sha256 == hashlib.sha256((last[: len(last) - half] + first[:half]).encode()).hexdigest()
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_fingerprints_count_repeats(spark):
    line = prose(1, 12) + " "
    moved = [" ".join(prose(k, 30) for k in order) for order in ([1, 1, 2, 2, 3, 3], [3, 1, 2, 3, 2, 1])]
    rows = spark.createDataFrame([(line * 10, line * 1000), (line * 10, line * 10), tuple(moved)], "a string, b string")
    alike = [r[0] for r in rows.coalesce(1).select(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()]
    assert alike[0] < 0.3 and alike[1] == 1 and alike[2] < 0.8


@pytest.mark.parametrize(
    "html",
    [
        "<html><head><title>t</title><meta charset=utf-8><body><p>main</p>",
        "<head><title>t</title><style>x</style><p>main</p>",
        "<head><title>t</head><body><p>main</p>",
        *[f"<div><{tag}><b>t</b></div><p>main</p>" for tag in ("select", "button", "svg", "object", "iframe", "noscript", "textarea")],
        "<ul><li><button>t<li>main</ul>",
        "<svg><g>t</g><svg>t</svg>t</svg><p>main</p>",
        "<div><object><div>t</div>t</object>main</div>",
    ],
)
def test_left_out_end_tags_keep_the_page(html):
    assert "".join(data for _, data, _ in page_text.Page(html).pieces).split() == ["main"]


def test_main_text_leaves_the_rest_out(spark):
    model = page_text.train_page_model(400)
    story = "".join(f"<p>{prose(k, 40)}. More &amp; more.</p>" for k in range(4))
    html = f'<nav><a href="#">Home</a></nav><div class="ad">Buy</div><article><h1>A title</h1>{story}</article><div class="comments"><p>Nice one</p></div><footer>me</footer><script>x</script>'
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (None, "v", "")], "page_id int, url string, html string")
    got = {r.page_id: r for r in page_text.extract_main_text(pages, model).collect()}
    want = " ".join(["A title", *[f"{prose(k, 40)}. More & more." for k in range(4)]])
    assert (got[1].text, got[1].n_chars) == (want, len(want))
    assert got[2].text == "" and got[None].n_chars == 0


def test_classifiers_hold_on_unseen_rows(spark, empty):
    # Made-up texts: bad ones shout or repeat a word, toxic ones hold one of two invented insults.
    rows = []
    for i in range(900):
        text, bad, toxic = prose(i, 60).capitalize() + ".", i % 6 == 0, i % 5 == 0
        text = (text.upper() + "!!") if bad and i % 4 else " ".join([text.split()[0]] * 50) if bad else text
        rows.append((i, text + (" zorkel quibbit" if toxic else ""), int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.drop("text")
    for model, folds, held, column in (
        (quality.train_quality(docs, labels), quality.HELD_OUT_FOLDS, quality.HELD_OUT_FOLD, 2),
        (toxicity.train_toxicity(docs, labels), toxicity.HELD_OUT_FOLDS, toxicity.HELD_OUT_FOLD, 3),
    ):
        out = [r for r in quality.scored(docs, model.score, folds, held).collect() if r.held_out]
        assert all(zlib.crc32(str(r.doc_id).encode()) % folds == held for r in out)
        assert np.mean([r.predicted == rows[r.doc_id][column] for r in out]) > 0.95
        assert all(0 <= s <= 1 for s in model.score([None, "", "日本"]))
    assert quality.keep_good(empty, quality.train_quality(empty, labels)).count() == 0
    assert toxicity.train_toxicity(empty, labels).score(["a"])[0] < 0.3


def test_repeated_passages_go_without_the_driver(spark):
    # Passages that partly agree: their suffixes must be compared. All texts are made up.
    texts = [BASE, prose(11, 30) + BASE[100:400] + prose(12, 30), prose(13, 20) + BASE[130:430] + prose(11, 30), BASE[90:150]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    out = repeated_passages.cut_repeats(docs)
    for r in out.collect():
        raw, earlier = texts[r.doc_id].encode(), [t.encode() for t in texts[: r.doc_id]]
        gone = {b for a in range(len(raw) - 49) if any(raw[a : a + 50] in t for t in earlier) for b in range(a, a + 50)}
        assert {b for s in r.spans for b in range(s.first, s.end)} == gone and r.n_removed == len(gone)
    # What the passages are is joined to the texts in tasks, never sent through the driver.
    windows = repeated_passages.repeated_windows(docs.withColumn("row_key", F.xxhash64("doc_id", "text")), 50)
    assert "broadcast" not in windows._jdf.queryExecution().logical().toString()
