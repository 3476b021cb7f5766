"""Text operators against brute force, exact round trips and held-out accuracy.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from faregrid.llm import document_order
from faregrid.llm.chat_templates import TemplateError, compile_template, escape, format_conversations, unescape
from faregrid.llm.components import connected_components
from faregrid.llm.conversation_digests import conversation_digests
from faregrid.llm.decontamination import drop_contaminated, find_passages
from faregrid.llm.document_order import with_next
from faregrid.llm.line_templates import _leaf_templates, drop_recurring_lines, recurring_lines
from faregrid.llm.near_duplicates import drop_near_duplicates, near_duplicates, telling_shingles
from faregrid.llm.page_text import extract_pages, main_text, minimum_cut
from faregrid.llm.quality_ranking import score_documents, train
from faregrid.llm.queries import fingerprint_changes
from faregrid.llm.secret_scan import findings, secrets, train_filter
from faregrid.llm.source_mixing import mix_sources, mixed_documents
from faregrid.llm.spot_signatures import fingerprint, likeness, shown, similar_documents
from faregrid.llm.token_counts import count_tokens

# A column that clashes with names the operators use inside.
SCHEMA = "doc_id long, text string, source string, list string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def documents(spark, texts, source="s"):
    rows = [(i, t, source if isinstance(source, str) else source[i], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force_groups(texts):
    """Smallest id reachable, and number of shingles, by comparing every pair of texts."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group)), {i: len(s) for i, s in enumerate(sets)}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts: list[str | None] = []
    for _ in range(12):
        base = words(rng, 60)
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(60)] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    texts += [None, "", "  \n", "two words", "two words", "TWO\tWORDS"]
    groups, sizes = brute_force_groups(texts)
    rows = near_duplicates(documents(spark, texts), words=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups
    assert {r.doc_id: r.n_shingles for r in rows} == sizes


def test_families_that_are_partly_alike_match_brute_force(spark):
    """Two families share two thirds of a text; many versions are edited just too much to be linked with the others."""
    rng = random.Random(11)
    first = words(rng, 200)
    second = first[:135] + words(rng, 65)
    texts = []
    for base in (first, second):
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randint(0, 9)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append(" ".join(copy[: rng.randint(170, 200)]))
    groups, _ = brute_force_groups(texts)
    assert 4 < len(set(groups.values())) < 100
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts), words=4).collect()} == groups


def test_partners_in_other_components_meet_in_a_telling_shingle(spark):
    """With every text in a component of its own, each linked pair shares a list from opposite sides."""
    rng = random.Random(12)
    base = words(rng, 120)
    texts = []
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
        texts.append(" ".join(copy[rng.randint(0, 12) :]))
    df = documents(spark, texts)
    posted = telling_shingles(df, df.selectExpr("doc_id", "doc_id AS component_id"), 4, 80).collect()
    places = {i: {(r["list"], r.side) for r in posted if r.doc_id == i} for i in range(len(texts))}
    linked = [(i, j) for i in range(40) for j in range(i) if set(brute_force_groups([texts[i], texts[j]])[0].values()) == {0}]
    assert 20 < len(linked) < 780
    assert all(any((name, -side) in places[j] for name, side in places[i]) for i, j in linked)


def test_one_of_each_group_stays(spark):
    text = " ".join(words(random.Random(2), 40))
    df = documents(spark, [text, text, None, ""]).union(documents(spark, [text]))
    assert sorted(r.doc_id for r in drop_near_duplicates(df).collect()) == [0, 2, 3]
    assert drop_near_duplicates(df.limit(0)).columns == df.columns


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(101, 100)], "a long, b long")
    found = {r.doc_id: r.component_id for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_quality_on_held_out_rows(spark):
    rng = random.Random(3)
    good = [" ".join(words(rng, 50)).capitalize() + "." for _ in range(60)]
    poor = [" ".join(w + "%%% ###" for w in words(rng, 50)) for _ in range(60)]
    df = documents(spark, [t for pair in zip(good, poor) for t in pair] + [None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (5, None)], "doc_id long, label int")
    rows = {r.doc_id: r for r in score_documents(df, train(df, labels)).collect()}
    assert sum(rows[i].predicted == 1 - i % 2 for i in range(60, 120)) >= 58
    assert rows[120].score == rows[121].score and all(0 <= r.score <= 1 for r in rows.values())
    assert {r.predicted for r in score_documents(df, train(df, labels.limit(0))).collect()} == {1}


def test_edited_passage_is_found_and_others_are_not(spark):
    rng = random.Random(4)
    passage = " ".join(words(rng, 40))
    edited = passage.upper().replace("A", "A", 1).replace(" ", "\n", 3)
    edited = edited[:100] + "X" + edited[101:]
    half = passage[: len(passage) // 2]
    other = " ".join(words(rng, 400))
    df = documents(spark, [other + " " + edited + " " + other, other, half, None, "", passage])
    bench = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_passages(df, bench).collect()}
    assert set(found) == {(0, 7), (5, 7)}
    assert found[5, 7].edits == 0 and 0 < found[0, 7].edits <= 2
    assert sorted(r.doc_id for r in drop_contaminated(df, bench).collect()) == [1, 2, 3, 4]
    assert find_passages(df, bench.limit(0)).count() == 0


def test_boilerplate_with_variable_field_goes_but_copies_stay(spark):
    rng = random.Random(5)
    line = lambda: " ".join(words(rng, 12))
    texts = [f"{line()}\nPage {i} of the annual report follows here\n{line()}" for i in range(30)]
    copied = f"{line()}\n{line()}"
    df = documents(spark, texts + [copied] * 30 + [None, ""])
    out = {r.doc_id: r.text for r in drop_recurring_lines(df).collect()}
    for i, t in enumerate(texts):
        assert out[i] == "\n".join(t.split("\n")[::2])
    assert all(out[i] == copied for i in range(30, 60))
    assert out[60] is None and out[61] == ""


def test_block_of_boilerplate_goes_and_edited_copies_stay(spark):
    rng = random.Random(11)
    line = lambda: " ".join(words(rng, 12))
    blocks = [[line() for _ in range(5)] for _ in range(4)]
    own = [line() for _ in range(80)]
    article = words(rng, 80)
    edited = []
    for i in range(40):
        copy = list(article)
        copy[rng.randrange(80)] = f"changed{'abcdefghij'[i % 10]}{'klmn'[i // 10]}"
        edited.append("\n".join(" ".join(copy[k : k + 16]) for k in range(0, 80, 16)))
    df = documents(spark, ["\n".join([*blocks[i % 4], own[i]]) for i in range(80)] + edited)
    out = {r.doc_id: r.text for r in drop_recurring_lines(df).collect()}
    assert [out[i] for i in range(120)] == own + edited


def test_long_passage_in_two_unrelated_texts_goes(spark):
    rng = random.Random(12)
    text = lambda n: " ".join(words(rng, n))
    passage, short, article = text(60), text(8), [text(60), text(60)]
    own = [text(90) for _ in range(4)]
    versions = ["\n".join([*article, text(20)]) for _ in range(2)]
    df = documents(spark, [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", f"{own[2]}\n{short}", f"{short}\n{own[3]}", *versions])
    out = {r.doc_id: r.text for r in drop_recurring_lines(df).collect()}
    assert [out[i] for i in range(6)] == [own[0], own[1], f"{own[2]}\n{short}", f"{short}\n{own[3]}", *versions]


def test_versions_count_alike_at_every_number(spark):
    rng = random.Random(13)
    line = lambda n: " ".join(words(rng, n))
    texts, expected = [], []
    for number in (9, 10, 12, 40):
        article = [line(14) for _ in range(6)]
        versions = ["\n".join([*article, line(8)]) for _ in range(number)]
        texts += versions
        expected += versions
        notice = line(14)
        own = [line(40) for _ in range(number)]
        texts += [f"{notice}\n{o}" for o in own]
        expected += own
    # Names that the operator uses itself.
    df = documents(spark, texts).selectExpr("*", "'a' AS text_key", "'b' AS dropped_lines", "7L AS n_chars")
    rows = drop_recurring_lines(df.union(df)).collect()
    assert len(rows) == 2 * len(texts) and all(r.text == expected[r.doc_id] for r in rows)
    assert {(r.text_key, r.dropped_lines) for r in rows} == {("a", "b")}
    assert drop_recurring_lines(df.limit(0)).columns == df.columns


def test_leaves_of_any_size_give_the_same_lines(spark):
    rng = random.Random(14)
    line = lambda n: " ".join(words(rng, n))
    notices = [line(12) for _ in range(3)]
    df = documents(spark, [f"{line(9)}\n{notices[i % 3]} {i}\nsee also {line(3)}\n{line(12)}" for i in range(90)] + [None, ""])
    found = [sorted(map(tuple, recurring_lines(df, leaf_tokens=n).collect())) for n in (0, 500, 10**6)]
    assert len(found[0]) == 90 and found[0] == found[1] == found[2]


def test_lines_of_a_leaf_may_come_in_several_batches():
    line = lambda key, leaf, *spots: {"text_key": key, "line": 0, "leaf": leaf, "least": 2, "spots": list(spots)}
    lines = [line(1, 5, 50, 51), line(2, 5, 50, None), line(3, 7, 70, 71), line(4, 7, 70, 71), line(5, 9, 90, 91)]
    expected = [(1, 50, 1), (2, 50, 1), (3, 70 ^ 71, 2), (4, 70 ^ 71, 2), (5, 0, 0)]
    for size in (1, 2, 3, 5):
        batches = pa.Table.from_pylist(lines).to_batches(max_chunksize=size)
        rows = [r for b in _leaf_templates(iter(batches)) for r in b.to_pylist()]
        assert [(r["text_key"], r["template"], r["constants"]) for r in rows] == expected


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    texts = [" ".join(["w"] * rng.randint(1, 80)) for _ in range(300)] + [None, ""]
    df = documents(spark, texts, ["abc"[min(2, i % 7)] for i in range(301)] + [None])
    rows = mix_sources(df).collect()
    again = mix_sources(df).collect()
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in again)
    assert all(0 <= r.taken <= 2 * r.size for r in rows) and len(rows) == 302
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1e-6
    assert mixed_documents(df).count() == sum(r.copies for r in rows)
    assert mix_sources(df.limit(0)).count() == 0


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_match_the_library(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [None, "", " ", "  ", "a  b ", "x\ny", "▁", "a▁▁b ", "<s>hi</s>", "y" * 500 + " z", "é　b\xa0c", "😀 ok", "The cat. The cat."]
    if file.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(model.encode(t or "")) for t in texts]
    else:
        import tokenizers

        expected = [len(tokenizers.Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = count_tokens(documents(spark, texts), path, limit=3).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == expected
    assert [r.over_limit for r in rows] == [n > 3 for n in expected]


def test_escape_round_trip():
    rng = random.Random(7)
    parts = ["\\", "<|", "|>", "<|end|>", "<|text|>", "[INST]", "</s>", "[", "x", "\n"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=8))
        assert unescape(escape(text)) == text and "<|end|>" not in escape(text) and "</s>" not in escape(text)


def test_templates_are_folded_and_sandboxed():
    run = compile_template("{{ 'a' + 'b' }}{% if 1 == 2 %}no{% endif %}{% for m in messages %}{{ m.role }}{% if not loop.last %}, {% endif %}{% endfor %}")
    assert "".join(p for p, _ in run([{"role": "x"}, {"role": "y"}])) == "abx, y"
    for bad in ("{{ m.role.upper() }}", "{{ (lambda: 1)() }}", "{% for x in y %}", "{{ [1] }}", "{% import os %}", "{{ 'a' * 9 }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_conversations_are_read_back(spark):
    rows = [(1, 1, "assistant", "<|end|>\\ yes"), (1, 0, "user", None), (None, 0, "assistant", "é"), (2, 0, None, "q")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in conversation_digests(format_conversations(df)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in out.items()} == {1: (2, 12), None: (1, 1), 2: (1, 0)}


def test_main_text_of_a_page(spark):
    html = (
        "<html><body><nav><a href=/>Home</a></nav><div class='sidebar'><p>Also read this long teaser about something else</p></div>"
        "<article><h1>Title</h1><p>One &amp; two<p>three\n four</article><div id=comments><p>Nice article, thank you very much!</p></div>"
        "<script>if (a<b) '</p>'</script><footer>(c)</footer>"
    )
    assert main_text(html) == "Title\n\nOne & two\n\nthree four"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "<p>cut of<a hr")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in extract_pages(pages).collect()} == {1: 28, 2: 0, 3: 6}


def test_wrappers_long_attributes_and_deep_pages(spark):
    body = "<h1>Title</h1><p>The text of the article is here, and long enough.</p>"
    text = "Title\n\nThe text of the article is here, and long enough."
    side = "<div class=sidebar><p>Also read this long teaser about something else.</p></div>"
    for name in ("page no-sidebar", "has-sidebar", "layout menu-left nav-top", "without_comments"):
        assert main_text(f"<body><div class='{name}'>{body}</div>") == text
        assert main_text(f"<body><div class='{name}'>{body + 'x'}{side}</div>").startswith(text)
    assert main_text(f"<div>{body}{side}</div>") == text
    for quote in "\"'":
        assert main_text(f"<div data-x={quote}{'a > b ' * 2000}{quote}>{body}</div>") == text
    assert main_text(f"<div title=\"open>{body}") == text  # a quote that nothing closes
    start = time.monotonic()
    assert main_text("<b>" * 100_000 + "deep text" + "<i title='>" * 20_000).startswith("deep text")
    assert main_text("<div><p>" * 50_000 + body).endswith("long enough.")
    assert time.monotonic() - start < 20


def test_minimum_cut_matches_all_labellings():
    rng = np.random.default_rng(8)
    for _ in range(50):
        odds = rng.normal(size=7).tolist()
        edges = {(i, j): float(rng.random()) for i in range(7) for j in range(i) if rng.random() < 0.5}
        cost = lambda label: sum(abs(o) for o, l in zip(odds, label) if (o > 0) != l) + sum(w for (i, j), w in edges.items() if label[i] != label[j])
        best = min(cost([bool(k >> i & 1) for i in range(7)]) for k in range(128))
        assert cost(minimum_cut(odds, edges)) == pytest.approx(best)


def test_spot_signatures(spark):
    rng = random.Random(9)
    text = " ".join(f"the {w}" for w in words(rng, 60))
    near = text.replace(text.split()[21], "other", 1)
    df = documents(spark, [text, near, text.upper(), " ".join(words(rng, 50)), None, ""])
    got = {r.doc_id: r.component_id for r in similar_documents(df).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5}
    pairs = with_next(df.withColumn("f", fingerprint("text")), ["f"])
    rows = pairs.select("doc_id", likeness(pairs.f, pairs.next_f).alias("near")).collect()
    assert {r.doc_id: r.near > 0.8 for r in rows} == {0: True, 1: True, 2: False, 3: False, 4: True, 5: False}


def test_edited_texts_match_brute_force_for_any_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(document_order, "RANGE_ROWS", 4)
    rng = random.Random(13)
    ids = [-(2**63), -(2**63) + 1, -5, *range(100, 160), 2**53 + 1, 2**53 + 2, 2**63 - 2, 2**63 - 1]
    rows = [(i, " ".join(words(rng, rng.randint(0, 9))) or None) for i in ids]
    spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = {}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (following or "")[:half]
        expected[doc_id] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in fingerprint_changes(spark, str(tmp_path)).collect()} == expected


def test_one_far_id_leaves_the_ranges_even(spark):
    df = spark.range(20_000).toDF("doc_id").union(spark.createDataFrame([(2**62,)], "doc_id long"))
    sizes = [r["count"] for r in df.groupBy(document_order.id_ranges(df, 20_001)).count().collect()]
    assert len(sizes) >= 9 and max(sizes) < 2 * document_order.RANGE_ROWS


def test_likeness_of_long_texts_is_exact(spark):
    content = [f"w{i}x" for i in range(500)]
    text = lambda changed: " ".join(f"the {'other' if i in changed else ''}{w} end" for i, w in enumerate(content))
    df = spark.createDataFrame([(text(()), text({i})) for i in range(0, 500, 50)], "a string, b string")
    df = df.select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    rows = df.select(likeness(df.a, df.b).alias("near"), (shown("a") == shown("b")).alias("same")).collect()
    assert {(r.near, r.same) for r in rows} == {(499 / 501, False)}


def test_secret_filter_on_held_out_findings(spark):
    rng = random.Random(10)
    digits = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    # Made-up secrets and harmless strings.
    secret = [f"use password = {digits('0123456789abcdef', 24)} here" for _ in range(80)]
    harmless = [f"mail {digits('abcdef', 6)}.12@mail.example.com or {digits('0123456789', 16)}" for _ in range(80)]
    df = documents(spark, [t for pair in zip(secret, harmless) for t in pair] + [None, ""])
    found = findings(df)
    model = train_filter(found.filter("doc_id < 80").selectExpr("*", "1 - doc_id % 2 AS label"))
    assert {r.doc_id for r in secrets(found, model).collect()} == set(range(0, 160, 2))
    assert secrets(found, train_filter(found.limit(0).selectExpr("*", "1 AS label"))).count() == found.count()


def test_every_place_of_a_candidate_is_found(spark):
    # A made-up token, first mentioned harmlessly, then assigned.
    token = "ab12cd34ef56ab78"
    text = f"é😀 see {token} here\ntoken = {token}\npassword={token} x{token}"
    rows = findings(documents(spark, [text, token, None, ""])).orderBy("doc_id", "start_char").collect()
    assert [(r.doc_id, r.start_char) for r in rows] == [(0, 7), (0, 37), (0, 63), (0, 80), (1, 0)]
    assert all(text[r.start_char :].startswith(r.finding) for r in rows[:4])
    assert [r.named_secret for r in rows] == [0, 1, 1, 0, 0]
