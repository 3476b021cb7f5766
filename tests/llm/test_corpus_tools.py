"""Token ids, manifests and phrases against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from faregrid.llm.byte_bpe import _encoding, PATTERN, decode_documents, encode_documents
from faregrid.llm.manifest import fold, manifest, row_digest
from faregrid.llm.phrase_mining import Vocabulary, _phrases, _slices, mine_phrases
from faregrid.llm.phrase_trie import PhraseTrie

# Columns that clash with names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, ids string, chunk long, part string, n long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", 1, "y", 2) for i, t, lang in rows], SCHEMA)


def test_stitched_ids_match_the_library(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rng = random.Random(1)
    parts = ["the ", "we're", "'re", "  ", "\n \n", "é", "日本語", "123", "!?", "😀", " x", "<|endoftext|>", "\t", "'"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(150)]
    # Pre-tokens longer than an overlap, copies, and a tiny last chunk.
    texts += [None, "", "a" * 1000, " " * 500 + "b", texts[0], texts[1] * 5, texts[1] * 5, "ab " * 40 + "ab a"]
    df = documents(spark, [(i, t, "en") for i, t in enumerate(texts)] + [(None, texts[2] * 3, None)])
    library = _encoding(ranks, PATTERN)
    for stride, overlap in ((100, 30), (1000, 100)):
        rows = decode_documents(encode_documents(df, ranks, stride=stride, overlap=overlap), ranks).collect()
        assert len(rows) == len(texts) + 1
        for row in rows:
            text = texts[row.doc_id] if row.doc_id is not None else texts[2] * 3
            assert row.ids == library.encode_ordinary(text or "") and bytes(row.bytes) == (text or "").encode()
    assert encode_documents(df.limit(0), ranks).count() == 0


def hashed(text):
    return sha256(text.encode()).hexdigest()


def tree_paths(leaves):
    """Top of a hash tree, and the siblings of each leaf, by walking up level by level."""
    nodes, under, siblings = leaves, [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [(nodes[i : i + 2], under[i : i + 2]) for i in range(0, len(nodes), 2)]
        for digests, members in runs:
            for k, others in enumerate(members):
                for leaf in others:
                    siblings[leaf] += "".join(digests[:k] + digests[k + 1 :])
        nodes, under = [hashed("".join(d)) for d, _ in runs], [sum(m, []) for _, m in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_matches_plain_trees(spark, levels):
    langs = [None] * 3 + [""] + ["de"] * 4 + ["en"] * 21 + ["fr"] * 9
    big = 2**62  # beyond what a double holds exactly
    rows = [(big + i * 3 if i % 5 else -i, f"é{i}" if i % 4 else None, lang) for i, lang in enumerate(langs)]
    df = documents(spark, rows)
    leaf = row_digest("doc_id", "lang", "text")
    changed = row_digest("doc_id", "lang", leaf)
    picked = df.selectExpr("lang AS tree", "doc_id AS item", "*").withColumns({"leaf": leaf, "presented": leaf})
    out = {r["item"]: r for r in manifest(picked, levels).collect()}

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for doc_id, text, lang in sorted(rows, key=lambda r: (r[2] is not None, r[2] or "", r[0])):
        groups[lang].append((doc_id, hashed(written(doc_id) + written(lang) + written(text))))
    trees = [tree_paths([digest for _, digest in members]) for members in groups.values()]
    root, above = tree_paths([top for top, _ in trees])
    assert len(out) == len(rows)
    for members, (top, siblings), rest in zip(groups.values(), trees, above):
        for (doc_id, digest), own in zip(members, siblings):
            row = out[doc_id]
            assert (row.leaf, row.subroot, row.root, row.siblings, row.folded_root) == (digest, top, root, own + rest, root)
    wrong = manifest(picked.withColumn("presented", changed), levels).collect()
    assert all(r.folded_root != root == r.root and r.folded_root == fold(r.presented, r.sides, r.siblings) for r in wrong)


def test_manifest_of_odd_tables(spark):
    leaves = documents(spark, [(None, "a", None), (1, "b", "en"), (1, "b", "en")]).selectExpr("lang AS tree", "doc_id AS item", "text")
    leaves = leaves.withColumn("leaf", row_digest("text")).withColumn("presented", row_digest("text"))
    rows = manifest(leaves).collect()
    assert len(rows) == 3 and all(r.folded_root == r.root for r in rows)
    assert manifest(leaves.limit(0)).count() == 0


def plain_phrases(rows, min_count, top):
    """Collocations counted and compared in memory."""
    words, f = Counter(), defaultdict(Counter)
    for _, text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            f[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    out = []
    for lang, n in words.items():
        count, scored = f[lang], []
        several = [p for p, a in count.items() if len(p) > 1 and a >= min_count]
        for p in several:
            a = count[p]
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and count[q] >= a and inside(q) for q in several):
                continue
            score, _, l, r = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def test_phrases_are_read_a_few_texts_at_a_time():
    text = "some words of a text " * 2_500
    batch = pa.record_batch({"lang": ["en", "fr"] * 100, "text": [text] * 200})
    tracemalloc.start()
    found = Counter()
    for lang, numbers in _slices(iter([batch]), Vocabulary(), len(text)):
        found[lang] += len(numbers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["en"] == found["fr"] and found["en"] >= 100 * 12_500
    assert peak < len(text) * 200 / 2


def test_phrases_look_up_each_word_of_a_slice_once():
    looked_up = []

    class Noting(Vocabulary):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    vocabulary = Noting()
    looked_up.clear()
    batch = pa.record_batch({"lang": ["en"] * 3, "text": ["One two,  two\tone" * 50, "", "É one\r\n.two"]})
    ((lang, numbers),) = _slices(iter([batch]), vocabulary, 10_000)
    plain = "One two,  two\tone" * 50 + "\n\nÉ one\r\n.two"
    expected = re.findall(r"\n|[^ \n]+", re.sub(r"[,.\r\n]", "\n", plain.replace("O", "o").replace("\t", " ")))
    assert lang == "en" and [vocabulary.words[n].decode() for n in numbers] == expected
    assert len(looked_up) == len(set(looked_up))


def test_phrases_with_a_rare_triple_are_not_counted():
    numbers = np.array([2, 3, 4, 5, 2, 3, 4, 5, 6])
    frequent = np.array([True, False, False, False, True, True, False])  # 2 3 4, and once 3 4 5
    found = dict(_phrases(numbers, np.full(9, True), np.full(8, True), frequent, 5))
    assert {p: n for p, n in found.items() if len(p) > 2} == {(2, 3, 4): 2, (3, 4, 5): 1, (2, 3, 4, 5): 1}
    assert found[3, 4] == found[3,] == 2 and found[5, 6] == 1


@pytest.mark.parametrize("held", [1_000_000, 40])
def test_phrases_match_brute_force(spark, held):
    rng = random.Random(2)
    parts = ["New York ", "new  york city ", "of the ", "a a a a ", "É\tx ", "one, ", "two\n", ".", "\xa0 ", "it\x1cis ", *"abcdefgh"]
    rows = [(i, "".join(rng.choices(parts, k=60)), ["en", "de", None][i % 3]) for i in range(90)] + [(90, None, "en"), (91, "", "xx"), (91, "", "xx")]
    found = mine_phrases(documents(spark, rows), min_count=5, top=50, max_phrases=held, max_words=held, slice_chars=500)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 5, 50)
    assert mine_phrases(documents(spark, rows).limit(0)).count() == 0


def test_trie_counts_and_spills_whole_subtrees():
    rng = random.Random(3)
    trie, expected, spilled = PhraseTrie(burst=3), Counter(), Counter()
    for _ in range(3000):
        phrase = tuple(rng.choices(range(5), k=rng.randint(1, 5)))
        trie.add(phrase, 2)
        expected[phrase] += 2
        if len(trie) > 400:
            for first, phrases in trie.spill(200):
                assert {p[0] for p in phrases} == {first} and first not in trie.root
                spilled.update(phrases)
    for _, phrases in trie.spill(0):
        spilled.update(phrases)
    assert spilled == expected and len(trie) == 0
