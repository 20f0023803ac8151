"""Token counts, the tree of common beginnings and lexical search, against plain Python versions.

All texts and conversations here are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re

import pytest

from salescope.llm import lexical_search, token_counts
from salescope.llm.conversation_trie import conversation_trie
from salescope.llm.tokenizer_words import WordCutter, tokenizer_file
from salescope.llm.tree_contraction import subtree_sums

BYTE_LEVEL = "byte_bpe_50k.json"
LOWER = {c: c + 32 for c in range(65, 91)}


def odd_texts(rng):
    alphabet = ["a", "Bc", "'s", "'", "12", " ", "  ", "\n", "\t\t", "\x1c", "\x85", "\xa0", "é", "漢字", "、", "。", "か", "<|endoftext|>", "!?", "İ", "　"]
    return [None, "", " "] + ["".join(rng.choices(alphabet, k=rng.randint(1, 400))) for _ in range(300)] + ["x1" * 5000, "long text, " * 9000]


def test_pieces_have_the_tokens_of_the_whole():
    tokenizer = WordCutter(tokenizer_file(BYTE_LEVEL)).tokenizer
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    for text in odd_texts(random.Random(4)):
        pieces = list(token_counts.safe_pieces(text or "", 7))
        assert "".join(pieces) == (text or "")
        assert [i for piece in pieces for i in ids(piece)] == ids(text or "")


def test_token_counts_equal_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 500)
    definition = tokenizer_file(BYTE_LEVEL)
    tokenizer = WordCutter(definition).tokenizer
    texts = odd_texts(random.Random(5))
    docs = spark.createDataFrame([(k % 50, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, N_Tokens string").repartition(3)
    found = token_counts.count_tokens(docs, definition)
    assert found.columns == ["doc_id", "text", "n_bytes", "n_tokens"]
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))


def test_subtree_sums_of_chains_stars_and_random_trees(spark):
    rng = random.Random(6)
    parent = {0: None} | {k: k - 1 for k in range(1, 60)}  # a chain
    parent |= {k: 30 for k in range(60, 90)} | {k: rng.randrange(k) for k in range(90, 200)}
    parent |= {200: None, 201: 200, 202: None}  # two more trees
    depth, total = {}, collections.Counter()
    for node in parent:
        depth[node] = 0 if parent[node] is None else depth[parent[node]] + 1
        at = node
        while at is not None:
            total[at] += node + 1
            at = parent[at]
    tree = spark.createDataFrame([(k, p, depth[k], k + 1, 1) for k, p in parent.items()], "node long, parent long, depth long, x long, one long")
    found = subtree_sums(tree, "x", "one").collect()
    assert len(found) == len(parent) and {r.node: r.x for r in found} == total
    assert {r.node: r.one for r in found}[200] == 2
    assert subtree_sums(tree.limit(0), "x").count() == 0


def trie_by_hand(conversations):
    """Every node as a tuple of turns, with the columns of ``conversation_trie``."""
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(m[:-1] == node for m in members if m),
                    len(childless), sum((len(members[n]) - 1) * words(n) for n in below), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def test_trie_against_every_prefix(spark):
    rng = random.Random(7)
    said = [("user", "hi there"), ("user", "hi"), ("bot", "hi there"), ("bot", ""), ("", "a\tb c")]
    conversations = {c: [said[min(rng.randrange(9), 4)] for _ in range(rng.randint(1, 6))] for c in range(60)}
    conversations |= {c: [said[0], said[2]] * 20 for c in (100, 9, 11)} | {200: []}
    rows = [(c, None if k == 0 else k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")], "conv_id int, turn int, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    assert sorted(map(tuple, conversation_trie(turns, ids).collect())) == trie_by_hand(conversations)
    assert conversation_trie(turns.limit(0)).count() == 0


def test_ranking_against_all_documents(spark):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(300)] + ["É", "Wort", "漢字"]
    text = lambda size: rng.choice([" ", "-", "\n"]).join(vocabulary[min(int(rng.expovariate(0.02)), 302)] for _ in range(size))
    docs = [(k, text(rng.randint(1, 120))) for k in range(400)]
    docs += [(500, None), (501, ""), (502, "?!"), (503, docs[3][1]), (3, docs[3][1]), (None, docs[4][1]), (504, text(5000))]
    items = [(k, text(rng.randint(3, 40))) for k in range(20)] + [(90, None), (91, "unheard words"), (92, docs[3][1]), (93, docs[4][1])]
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    counts = [(d, collections.Counter(terms(t))) for d, t in docs]
    filled, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    want = []
    for item, asked in items:
        scored = []
        for d, c in counts:
            m = 75 + 25 * c.total() * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(asked) if c[t])
            if score > 0:
                scored.append((-score, d is None, d or 0, d))
        want += [(item, rank, d, -s) for rank, (s, _, _, d) in enumerate(sorted(scored)[:7], 1)]
    table = spark.createDataFrame(docs, "doc_id int, text string").repartition(5)
    queries = spark.createDataFrame(items, "item_id int, text string")
    for query_bytes in (1 << 20, 300):
        found = lexical_search.rank_documents(table, queries, k=7, query_bytes=query_bytes)
        assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == want
    assert lexical_search.rank_documents(table.limit(0), queries).count() == 0 == lexical_search.rank_documents(table, queries.limit(0)).count()
