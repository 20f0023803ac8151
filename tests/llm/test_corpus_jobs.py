"""Corpus operators on small tables with odd rows, against plain Python versions.

All texts, addresses and credentials here are made up for the tests.
"""

import collections
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm import (bpe_codec, licence_scan, line_dedup, lm_scoring, pseudonyms, quality_rules, secret_scan, sequence_packing,
                           signature_join, top_k_search)
from salescope.llm.context_tree import DEPTH, ContextTree, at_depth, text_events
from salescope.llm.text_blocks import text_blocks
from salescope.llm.tokenizer_words import ByteLevelCutter, WordCutter, tokenizer_file
from salescope.llm.word_transducer import WordTransducer, compile_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, N_Words string"


def sentence(rng, size):
    return " ".join("".join(rng.choices(["ra", "ti", "on", "É", "qu", "the"], k=rng.randint(1, 3))) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty and blank texts, a very long text, exact and near copies, a repeated row."""
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "one two", sentence(rng, 30_000)] + [sentence(rng, rng.randint(55, 200)) for _ in range(60)]
    words = texts[8].split()
    near = [" ".join([*words[:k], "changed", *words[k + 1:]]) for k in (0, 20)]
    texts += [texts[7], texts[7], *near] + [f"{sentence(rng, 60)}\nShared  Footer \n" for _ in range(12)]
    out = [(k, t, None if k % 7 == 0 else "en", "s1", "x") for k, t in enumerate(texts)]
    return [*out, out[9], (None, texts[10], "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_common_lines_go_and_the_rest_stays(docs, rows):
    kept = line_dedup.drop_common_lines(docs).collect()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    count = collections.Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    want = [(r[0], "\n".join(x for x in (r[1] or "").split("\n") if count[key(x)] < 10), r[4]) for r in rows]
    order = lambda x: (x[0] is None, x[0] or 0)
    assert sorted(((r.doc_id, r.text, r.N_Words) for r in kept), key=order) == sorted(want, key=order)
    assert sum(r.n_dropped for r in kept) == 12


def test_secrets_are_found_and_masked(spark):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    digits, value = "", zlib.crc32(body.encode())
    for _ in range(6):
        value, d = divmod(value, 62)
        digits = secret_scan.BASE62[d] + digits
    text = f"é PassWord = 'hunter22' AKIA{'A' * 16} {'0f' * 12} ghp_{body}{digits} ghp_{body}000000 token=short"
    found, = secret_scan.scan_secrets(spark.createDataFrame([(1, text, "x")], "doc_id int, text string, secrets string"), mask="#").collect()
    assert [s.kind for s in found.secrets] == ["assign", "access", "hex", "checked"]
    assert found.text == f"é #' # # # ghp_{body}000000 token=short"
    assert secret_scan.find_secrets(None) == [] == secret_scan.find_secrets("")


def test_encoding_equals_the_tokenizer(docs, rows):
    definition = tokenizer_file("word_bpe_49k.json")
    tokenizer = WordCutter(definition).tokenizer
    found = bpe_codec.decode_ids(bpe_codec.encode_texts(docs, definition, lexicon_words=20), definition).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert (r.token_ids, r.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("name,kind", [("word_bpe_49k.json", WordCutter), ("byte_bpe_50k.json", ByteLevelCutter)])
def test_words_merge_alone(name, kind):
    cutter = kind(tokenizer_file(name))
    for text in ["It's  1²3 \n\n ÀB<|endoftext|> x", "ΣΑΣ İx   漢字 é", "\x1c a\x85b", "", " "]:
        assert [i for w in cutter.cut(text) for i in cutter.merge(w)] == cutter.tokenizer.encode(text, add_special_tokens=False).ids


def test_transducer_finds_its_words_alone():
    entries = {w: [k, k + 1] for k, w in enumerate(["nation", "station", "stations", "é", "a"])} | {"": []}
    found = WordTransducer(compile_words(entries))
    assert {w: found.find(w) for w in entries} == entries
    assert [found.find(w) for w in ("nat", "stationx", "b")] == [None] * 3


def test_packing_is_gapless(docs, rows):
    definition = tokenizer_file("byte_bpe_50k.json")
    pieces = sequence_packing.pack_documents(docs, definition, length=64)
    found = pieces.collect()
    tokenizer = WordCutter(definition).tokenizer
    stream = collections.defaultdict(dict)
    for p in found:
        stream[p.sequence_id][p.offset] = np.frombuffer(p.ids, "<u4")
    whole = np.concatenate([part[k] for _, part in sorted(stream.items()) for k in sorted(part)])
    assert all(sum(map(len, part.values())) == 64 for s, part in stream.items() if s < max(stream))
    ends = np.flatnonzero(whole == 1)
    texts = collections.Counter(tuple(x[:-1]) for x in np.split(whole, ends + 1)[:-1])
    assert texts == collections.Counter(tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows)
    assert {len(r.ids) for r in sequence_packing.fill_sequences(pieces, 64).collect()} <= {4 * 2**k for k in range(7)}


def test_similar_documents_against_all_pairs(docs, rows):
    found = signature_join.similar_documents(docs, width=3, percent=90).collect()
    sets = {}
    for r in rows:
        w = WORD.findall((r[1] or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[r[0]] = set(zip(w, w[1:], w[2:], strict=False)) if len(w) > 2 else {tuple(w)} if w else set()
    own = {k: k for k in sets if k is not None}
    for _ in range(3):
        for a in own:
            for b in own:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    own[a] = own[b] = min(own[a], own[b])
    assert len(found) == len(rows) and len(set(own.values())) < len(own) - 3
    for r in found:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), own.get(r.doc_id))


def test_blocks_stay_small_and_let_all_parts_meet(spark):
    # group 1: nobody linked yet; group 2: one large part and a few others; group 3: one part
    part = {1: lambda k: k, 2: lambda k: max(0, k - 280), 3: lambda k: 0}
    members = [(g, k, own(k)) for g, own in part.items() for k in range(300)]
    dealt = signature_join._paired_blocks(spark.createDataFrame(members, "group long, id long, part long"), 50).collect()
    pieces = collections.defaultdict(list)
    for r in dealt:
        pieces[r.group, r.piece].append((r.id, r.part))
    assert max(map(len, pieces.values())) < 160
    for group, own in part.items():
        met = {(a, b) for (g, _), ids in pieces.items() if g == group for a, x in ids for b, y in ids if a < b and x != y}
        assert met == {(a, b) for a in range(300) for b in range(a + 1, 300) if own(a) != own(b)}


def test_different_pages_around_one_passage(spark, monkeypatch):
    monkeypatch.setattr(signature_join, "GROUP_ROWS", 4)
    # made-up pages: one shared passage, other words of their own; the last two are near copies
    pages = [f"rare shared passage here {' '.join(f'w{k}x{i}' for i in range(30))}" for k in range(40)]
    pages.append(f"{pages[-1]} more")
    found = signature_join.similar_documents(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string"), width=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: min(k, 39) for k in range(41)}


def test_signature_tree_keeps_every_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 400).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[k % 30:], rng.integers(0, 2**63, k % 30).astype(np.uint64)])) for k in range(150)]
    bits = np.frombuffer(b"".join(map(signature_join.signature, sets)), np.uint64).reshape(150, -1)
    tree = signature_join.SignatureTree(np.array(list(map(len, sets))), np.arange(150), bits, 90)
    found = {tuple(sorted(p)) for a, b in tree.pairs() for p in zip(a.tolist(), b.tolist(), strict=True)}
    linked = {(a, b) for a in range(150) for b in range(a + 1, 150)
              if 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b]))}
    assert linked and linked <= found


def test_licence_phrases_and_notices(spark):
    texts = [None, "", "Licensed under CC BY-NC 4.0. All rights\nreserved.", "Released under the MIT License.", "cc bytes general public"]
    found = licence_scan.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found] == [
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved"),
        (5, 0, None, None, "", "mit"), (4, 0, None, None, "", "")]


def test_quality_counts_and_verdict(spark):
    rng = random.Random(5)
    good = [sentence(rng, 120) for _ in range(80)]
    junk = [" ".join(w + "###$$$" for w in sentence(rng, 120).split()), "same words here " * 40, "short", None]
    docs = spark.createDataFrame([(k, t, "en", None) for k, t in enumerate(good + junk)], "doc_id int, text string, lang string, source string")
    found = quality_rules.judge_quality(docs).orderBy("doc_id").collect()
    assert all(r.kept for r in found[:80]) and not any(r.kept for r in found[80:])
    assert [r.n_repeat_words for r in found[80:]] == [0, 120, 0, 0]


def test_pseudonyms_keep_format_and_links(spark):
    values = ["4111 1111 1111 1111", "4111 1111 1111 1112", "2024-02-29", "31.12.1999", "10.20.30.40", "+1 (212) 555-0147", "2024-02-31"]
    docs = spark.createDataFrame([(1, "a " + " | ".join(values)), (2, f"x {values[0]} y"), (3, None), (4, "no data")], "doc_id int, text string")
    one, two, none, plain = pseudonyms.replace_personal_data(docs, "k'ey").orderBy("doc_id").collect()
    new = one.text[2:].split(" | ")
    assert [a == b for a, b in zip(values, new, strict=True)] == [False, True, False, False, False, False, True]
    assert [re.sub(r"\d", "9", v) for v in new[:4]] == [re.sub(r"\d", "9", v) for v in values[:4]]
    assert two.text == f"x {new[0]} y" and (none.text, none.n_personal, plain.n_personal, one.n_personal) == (None, 0, 0, 5)


def test_cards_next_to_short_numbers_are_replaced(spark):
    # made-up documents around card numbers reserved for testing
    card, spaced, short = "4111111111111111", "4111 1111 1111 1111", "378282246310005"
    texts = [f"{card} 12/27", f"{spaced} 123", f"12 {spaced}", f"7 {card} 123", f"{card} {short} 1234", f"{spaced.replace(' ', '-')}-123", card]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r.text for r in pseudonyms.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    new, other = found[-1], found[4].split()[1]
    groups = [new[k:k + 4] for k in range(0, 16, 4)]
    assert new != card and other != short
    assert found == [f"{new} 12/27", f"{' '.join(groups)} 123", f"12 {' '.join(groups)}", f"7 {new} 123", f"{new} {other} 1234", f"{'-'.join(groups)}-123", new]


def test_phone_numbers_of_many_countries(spark):
    # made-up numbers
    phones = ["+49 30 12345678", "+33 1 23 45 67 89", "+34 912 345 678", "+15551234567", "555.123.4567", "(555) 123-4567", "+49 (0)30 1234567",
              "030 12345678", "030/1234567", "01 23 45 67 89", "0612345678", "912 345 678", "020 7946 0958", "0049 30 12345678"]
    others = ["12345678", "2019 2020 2021", "3.14159265358", "1 912 345 678", "0123456789abcdef", "10:30:00"]
    docs = spark.createDataFrame([(k, f"{v}\ntel:{v}, {v}.") for k, v in enumerate(phones + others)] + [(99, "+49 30 12345678 2024-01-15")], "doc_id int, text string")
    *found, dated = pseudonyms.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert [r.n_personal for r in found] == [3] * len(phones) + [0] * len(others)
    for r, old in zip(found, phones, strict=False):
        new = r.text.split("\n")[0]
        assert r.text == f"{new}\ntel:{new}, {new}." and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
    assert dated.n_personal == 2 and found[0].text.startswith("+49 ") and found[3].text.startswith("+1")


def test_dates_in_many_forms(spark):
    # made-up dates; the last ones don't exist or are none
    dates = ["2024-02-29", "2024/02/29", "2024/2/9", "31.12.1999", "1.2.1999", "12/25/1984", "25/12/1984", "1/2/2024", "31/1/2024"]
    others = ["2023-02-29", "31.02.2020", "32/12/2020", "1.2.3", "1/2/3"]
    docs = spark.createDataFrame(list(enumerate(f"on {d}, and {d}" for d in dates + others)), "doc_id int, text string")
    found = pseudonyms.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert [r.n_personal for r in found] == [2] * len(dates) + [0] * len(others)
    for r, old in zip(found, dates, strict=False):
        new = r.text[3:].split(",")[0]
        assert new != old and r.text == f"on {new}, and {new}" and re.sub(r"\d+", "", new) == re.sub(r"\d+", "", old)
    # one day has one pseudonym in every form
    assert found[0].text[3:13].replace("-", "/") == found[1].text[3:13]


def test_a_random_key_is_kept(spark):
    key = pseudonyms.pseudonym_key(spark)
    assert len(key) == 64 and key == pseudonyms.pseudonym_key(spark)


def test_digit_permutation_is_one_to_one(spark):
    sql = pseudonyms._permuted_digits("lpad(cast(id AS string), 3, '0')", "key")
    assert {r.p for r in spark.range(1000).select(F.expr(sql).alias("p")).collect()} == {f"{k:03}" for k in range(1000)}


def test_context_tree_is_a_distribution():
    # "ab" five times and "ac" once, seen at every depth
    text, count = [(0x20, ord("a")), (ord("a"), ord("b")), (ord("a"), ord("c"))], [6, 5, 1]
    event = np.array([before << 8 * DEPTH | byte for before, byte in text], np.uint64)
    levels = [np.unique(at_depth(event, d), return_inverse=True) for d in range(DEPTH + 1)]
    tree = ContextTree(np.concatenate([e for e, _ in levels]), np.concatenate([np.bincount(w, count) for _, w in levels]))
    after_a = np.array([ord("a") << 8 * DEPTH | byte for byte in range(256)], np.uint64)
    chance = 10 ** tree.log_probability(after_a)
    assert chance.sum() == pytest.approx(1, abs=1e-5) and chance.argmax() == ord("b")


def test_scores_and_word_counts(docs, rows):
    found = lm_scoring.score_texts(docs, F.col("doc_id") % 10 == 3, known_words=5).collect()
    tokens = lambda t: [*WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), "\n"]
    count = collections.Counter(w for r in rows if r[0] is None or r[0] % 10 != 3 for w in tokens(r[1]))
    total, text = sum(count.values()), {r[0]: tokens(r[1]) for r in rows}
    for r in found:
        own = text[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_scores_use_every_context(docs):
    rng = random.Random(5)  # random letters, made up for this test: most contexts occur once
    odd = docs.union(docs.sparkSession.createDataFrame([(1000 + k, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz 0123456789", k=3000)), "en", "s1", "x") for k in range(40)], SCHEMA))
    found = [{(r.doc_id, r.n_tokens): r.score for r in lm_scoring.score_texts(odd, F.col("doc_id") % 10 == 3, known_events=most).collect()} for most in (50, 1 << 20)]
    block = next(text_blocks(pa.array([r.text for r in odd.collect()]), 1 << 30)).lowered()
    ids = [r.doc_id for r in odd.collect()]
    event, text = text_events(block, block.words())
    learnt = event[np.array([k is None or k % 10 != 3 for k in ids])[text]]
    levels = [np.unique(at_depth(learnt, d), return_counts=True) for d in range(DEPTH + 1)]
    assert len(levels[-1][0]) > 1 << 16
    want = np.bincount(text, ContextTree(*(np.concatenate(x) for x in zip(*levels, strict=True))).log_probability(event), len(ids))
    words = block.words().per_row + 1
    for scores in found:
        assert scores == pytest.approx({(k, int(n)): x for k, n, x in zip(ids, words, want, strict=True)})


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = [(k, rng.normal(size=20).round(1).tolist()) for k in range(200)]
    odd = [(900, None), (901, [None] * 20), (902, [math.nan] * 20), (903, vectors[3][1]), (904, [])]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>").repartition(3)
    found = top_k_search.nearest_vectors(table, table.where("vec_id % 50 = 0"), k=4, block_rows=64).collect()
    whole = {k: np.floor(256 * np.array(v)) for k, v in [*vectors, odd[3]]} | {904: np.zeros(20)}
    want = {(q, rank, k, -s) for q in (0, 50, 100, 150)
            for rank, (s, k) in enumerate(sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:4], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == want


@pytest.mark.parametrize("scale", [0.01, 1, 1e6])
def test_nearest_vectors_of_many_dimensions(spark, scale):
    # the greatest products are beyond what doubles hold exactly; two rows share each id below 20
    rng = np.random.default_rng(3)
    vectors = [(k % 280, (scale * rng.normal(size=70)).round(3).tolist()) for k in range(300)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").coalesce(1)
    queries = table.where("vec_id between 100 and 180")
    whole = [(k, [math.floor(256 * x) for x in v]) for k, v in vectors]
    product = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    want = {(q, rank, k, -s) for q, v in whole if 100 <= q <= 180
            for rank, (s, k) in enumerate(sorted((-product(v, w), k) for k, w in whole if k != q)[:6], 1)}
    assert {tuple(r) for r in top_k_search.nearest_vectors(table, queries, k=6).collect()} == want
    few = top_k_search.nearest_vectors(table.where("vec_id between 100 and 103"), queries.where("vec_id = 100"), k=6)
    assert {r.vec_id for r in few.collect()} == {101, 102, 103}
    assert top_k_search.nearest_vectors(table.limit(0), queries).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    byte_level, words = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
    for result in (line_dedup.drop_common_lines(none), secret_scan.scan_secrets(none), bpe_codec.encode_texts(none, words),
                   sequence_packing.pack_documents(none, byte_level), signature_join.similar_documents(none), licence_scan.find_licences(none),
                   quality_rules.judge_quality(none), pseudonyms.replace_personal_data(none, "k"), lm_scoring.score_texts(none, F.lit(False))):
        assert result.count() == 0


def test_blocks_cut_between_texts():
    texts = ["ab c", None, "", "Ünï x" * 9, "z"]
    blocks = list(text_blocks(pa.array(texts).slice(1), 4))
    assert [b.offset for b in blocks] == [0, 2, 3]
    assert b"".join(b.data.tobytes() for b in blocks).decode() == "".join(t or "" for t in texts[1:])
