"""Text operators on small made-up tables, against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cubereport.llm import (chat, decontaminate, embeddings, language, packing, pages, quality, shards, simhash,
                            toxicity)
from cubereport.llm.components import connected_components

DOCS = "doc_id bigint, text string, score string, component_id string"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "ti") for b in ("lem", "nor", "pas", "rit", "sun", "vak")]


@pytest.fixture(scope="module", autouse=True)
def workers_find_the_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def table(spark, texts: dict):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(k, t, "mine", "mine") for k, t in texts.items()], DOCS)


def groups_by_hand(values: dict, linked) -> dict:
    leader = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(values[a], values[b]) and leader[a] > leader[b]:
                    leader[a], changed = leader[b], True
    return leader


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(None, 3), (5, 5)]
    nodes = {n: n for a, b in links if a is not None and a != b for n in (a, b)}
    want = groups_by_hand(nodes, lambda a, b: (a, b) in links or (b, a) in links)
    for names in ("a bigint, b bigint", "node bigint, other bigint", "node bigint, group bigint"):
        got = connected_components(spark.createDataFrame(links, names))
        assert {r.node: r.component for r in got.collect()} == want


def test_simhash_equals_brute_force(spark):
    rng = random.Random(2)
    base = prose(rng, 300)
    texts = {k: base.replace(" ", "  ", k).replace(WORDS[k], "changed", 1) for k in range(12)}
    texts |= {20: None, 21: "", 22: " \n", 23: "One two", 24: "one  TWO", 25: "É é", 26: prose(rng, 70_000), 27: base, 28: base}

    def by_hand(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = {k: by_hand(t) for k, t in texts.items()}
    want = groups_by_hand(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    docs = table(spark, texts)
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {k: (f"{prints[k]:016x}", want[k]) for k in texts}
    kept = simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    rng = random.Random(12)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (2, a), (3, c), (None, c), (None, "alone"), (3, b), (4, None), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = simhash.keep_one_of_each(docs, simhash.near_duplicates(docs)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept if r.doc_id != 4), key=str) == sorted([(1, a), (1, b), (3, c), (None, "alone")], key=str)
    assert sum(r.doc_id == 4 for r in kept) == 1


def test_split_trees_find_the_same_groups(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(20) for _ in range(300)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for size in (20, 1000):
        got = connected_components(simhash.fingerprint_links(prints, 2, tree_size=size))
        want = groups_by_hand({v: v for v in values}, lambda a, b: (a ^ b).bit_count() <= 2)
        assert {r.node: r.component for r in got.collect()} == {k: v for k, v in want.items() if
                                                                 k != v or list(want.values()).count(k) > 1}


def test_benchmark_passages_are_found_with_replaced_words(spark):
    rng = random.Random(4)
    passage = [f"term{k}" for k in range(20)]
    replaced = [w if k % 5 else "other" for k, w in enumerate(passage)]
    texts = {1: prose(rng, 50) + " " + " ".join(passage).upper() + ". " + prose(rng, 9), 2: " ".join(replaced),
             3: prose(rng, 500), 4: None, 5: "", 6: " ".join(passage[:6]) + " " + prose(rng, 40), 7: ", ".join(passage[3:17]),
             8: " ".join(w if k % 2 else "other" for k, w in enumerate(passage))}
    items = spark.createDataFrame([(1, " ".join(passage)), (1, " ".join(passage)), (2, None), (3, "too short")], "item_id bigint, text string")
    docs = table(spark, texts)
    found = decontaminate.benchmark_overlaps(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (7, 1)}
    assert found.where("doc_id = 1").first().first_word == 50
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, found).collect()} == {3, 4, 5, 6, 8}
    assert decontaminate.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_short_and_unspaced_benchmark_items_are_found(spark):
    rng = random.Random(13)
    items = {n: [f"item{n}word{k}" for k in range(n)] for n in range(1, 10)}
    texts, want = {}, set()
    for n, words in items.items():
        for k in range(-1, n):
            doc_id = 100 * n + k + 1
            texts[doc_id] = " ".join([prose(rng, 9), *(w if i != k else "other" for i, w in enumerate(words)), prose(rng, 9)])
            want |= {(doc_id, n)} if k < 0 or n >= 5 else set()
    # Made-up questions in scripts without spaces, quoted within longer clauses.
    unspaced = {20: "水在多少度时会沸腾", 21: "みずはなんどでふっとうしますか", 22: "น้ำเดือดที่กี่องศา"}
    texts |= {2000 + n: f"甲乙丙{text}丁戊己" for n, text in unspaced.items()} | {2100: "水会在零度时结冰"}
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()] + list(unspaced.items()), "item_id bigint, text string")
    found = decontaminate.benchmark_overlaps(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want | {(2000 + n, n) for n in unspaced}
    assert {r.first_word for r in found if r.item_id < 10} == {9} and {r.first_word for r in found if r.item_id >= 20} == {3}


def test_quotes_from_long_items_are_found_whichever_words_are_replaced(spark):
    rng = random.Random(14)
    item = [f"term{k}" for k in range(40)]
    patterns = [gone for n in range(3) for gone in combinations(range(13), n)]
    texts = {k: " ".join([prose(rng, 15), *("other" if i in gone else w for i, w in enumerate(item[14:27])), prose(rng, 15)])
             for k, gone in enumerate(patterns)}
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = {r.doc_id: r.share for r in decontaminate.benchmark_overlaps(table(spark, texts), benchmark).collect()}
    assert found == {k: pytest.approx(1 - len(gone) / 13) for k, gone in enumerate(patterns)}


def overlap_by_hand(text: list, item: list) -> tuple | None:
    """First word and share of the overlaps of two texts, from every window of every alignment that holds a seed."""
    length = min(13, len(item))
    found = []
    for shift in range(-len(item), len(text)):
        equal = [0 <= shift + i < len(text) and text[shift + i] == w for i, w in enumerate(item)]
        for begin in range(len(item) - length + 1):
            share = sum(equal[begin:begin + length]) / length
            seeds = any(all(equal[at + i] for i, bit in enumerate(mask) if bit == "1") and 0 <= shift + at <= len(text) - len(mask)
                        for mask in decontaminate.MASKS for at in range(begin, begin + length - len(mask) + 1))
            if share >= 0.8 and seeds:
                found.append((max(0, shift + begin), share))
    return (min(f for f, _ in found), max(s for _, s in found)) if found else None


def test_repeated_words_overlap_as_by_brute_force(spark):
    rng = random.Random(15)
    repeated = [["ha"] * 90, ["ha", "ho"] * 40, ["x"] + ["ha"] * 50 + ["y"] + ["ha"] * 9, (["ha"] * 11 + ["ho"]) * 6, WORDS[:17] * 5,
                ["ha"] * 12, [rng.choice(("ha", "ho")) for _ in range(80)], WORDS[:6] + ["ha"] * 40 + WORDS[:14]]
    items = [["ha"] * 30, ["ho", "ha"] * 10, ["ha"] * 8 + ["z"] + ["ha"] * 8, WORDS[:15], ["ha"] * 9 + WORDS[:9]]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id bigint, text string")
    found = decontaminate.benchmark_overlaps(table(spark, {k: " ".join(w) for k, w in enumerate(repeated)}), benchmark).collect()
    want = {(d, i): overlap_by_hand(text, item) for d, text in enumerate(repeated) for i, item in enumerate(items)}
    assert {(r.doc_id, r.item_id): (r.first_word, pytest.approx(r.share)) for r in found} == {k: v for k, v in want.items() if v}


def test_long_runs_of_equal_words_take_seconds(spark):
    benchmark = spark.createDataFrame([(1, "ha " * 30), (2, "ha ho " * 2000)], "item_id bigint, text string")
    texts = table(spark, {1: "ha " * 100_000, 2: "ho ha " * 50_000})
    began = time.monotonic()
    assert {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.benchmark_overlaps(texts, benchmark).collect()} == {(1, 1, 0), (2, 2, 0)}
    assert time.monotonic() - began < 60


def test_packing_keeps_every_id_once(spark):
    rng = random.Random(5)
    texts = {k: prose(rng, rng.choice((1, 40, 400, 3000))) for k in range(60)}
    texts |= {100: None, 101: "", 102: " two  spaces \n here ", 103: "it's <|endoftext|> 12,5 née\tÅ 北京 ½", 104: " x", 105: "a  b c",
              106: "<|endoftext|>", 107: "a<|endoftext|>b <|endoftext|><|endoftext|> c", 108: "a  <|endoftext|>  b <|endoftext|> "}
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(table(spark, texts).repartition(2), os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=512).collect()
    back, used = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(back.setdefault(r.doc_id, []))
        back[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert back == {k: plain.encode(t or "", add_special_tokens=False).ids + [1] for k, t in texts.items()}
    for parts in used.values():
        ends = [0] + [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert len(used) <= sum(map(len, back.values())) // 512 + 2


def test_balanced_sequences_have_even_cost():
    rng = random.Random(6)
    lengths = [rng.randrange(1, 700) for _ in range(3000)]
    cost = {}
    for _, _, length, sequence, _ in packing.balanced(lengths, 2048):
        cost[sequence] = cost.get(sequence, 0) + packing.sequence_cost(length)
    assert np.std(list(cost.values())) < 0.03 * np.mean(list(cost.values()))


def test_shards_hold_every_row_and_are_reproducible(spark, scratch):
    texts = {k: None if k % 7 == 0 else f"text {k % 5}" for k in range(203)}
    docs = table(spark, texts).withColumn("slot", F.lit("mine"))
    places = []
    for run, parts in (("a", 1), ("b", 5)):
        path = f"{scratch}/{run}"
        shards.write_shards(docs.repartition(parts), path, 8, seed=3, bucket_bytes=900)
        rows = spark.read.parquet(path).select("doc_id", "text", F.col("shard").cast("int"), "slot").collect()
        assert {r.doc_id: r.text for r in rows} == texts and len(rows) == 203
        places.append({r.doc_id: (r.shard, r.slot) for r in rows})
    sizes = [sum(s == k for s, _ in places[0].values()) for k in range(8)]
    assert places[0] == places[1] and max(sizes) - min(sizes) == 1
    assert sorted(places[0].values()) == [(k, i) for k in range(8) for i in range(sizes[k])]
    assert abs(np.corrcoef(list(places[0]), [s for s, _ in places[0].values()])[0, 1]) < 0.25


def test_samples_of_long_texts_are_smaller_and_keep_rare_ratings(spark):
    rng = random.Random(16)
    docs = table(spark, {k: " ".join(f"w{rng.getrandbits(40)}" for _ in range(200)) for k in range(400)})
    ratings = docs.select("doc_id", F.when(F.col("doc_id") % 40 == 0, 1).otherwise(0).alias("grade"))
    whole = quality.rated_sample(docs, ratings, "grade")
    assert len(whole) == 400 and set(whole["weight"]) == {1.0}
    size = sum(map(len, whole["codes"]))
    small = quality.rated_sample(docs, ratings, "grade", most_codes=size // 4)
    assert 60 <= len(small) <= 100 and sum(map(len, small["codes"])) <= size // 4
    assert set(small["rating"]) == {0, 1} and small["weight"].sum() == pytest.approx(400, rel=0.1)
    codes = dict(zip(whole["doc_id"], whole["codes"]))
    assert all((codes[d] == c).all() for d, c in zip(small["doc_id"], small["codes"]))
    assert len(quality.rated_sample(docs, ratings, "grade", most_codes=1)) == 1


def test_rows_without_an_id_spread_over_buckets(spark, scratch):
    docs = spark.createDataFrame([(None, f"text {k}") for k in range(90)] + [(1, None)] * 3, "doc_id bigint, text string")
    shards.write_shards(docs, f"{scratch}/a", 4, bucket_bytes=300)
    rows = spark.read.parquet(f"{scratch}/a").collect()
    assert sorted(r.text or "" for r in rows) == sorted([f"text {k}" for k in range(90)] + [""] * 3)
    assert len({(r.shard, r.slot) for r in rows}) == 93


def test_empty_tables_give_empty_results(spark, scratch):
    docs = table(spark, {1: "a"}).withColumn("lang", F.lit("xx")).limit(0)
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    shards.write_shards(docs, f"{scratch}/none", 3)
    results = [
        chat.chat_digests(chat.format_chats(turns)),
        embeddings.near_vectors(vectors),
        language.identify_languages(docs, language.fit_languages(docs)),
        packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")),
        pages.render_pages(docs.withColumn("html", F.col("text"))),
        spark.read.schema(docs.schema).parquet(f"{scratch}/none"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_chats_of_all_layouts_survive_the_template(spark):
    # Made-up turns; some try to look like marks of the template.
    tricky = "a<|end|>b <\\|x <|start|>assistant<|message|> \\ <|"
    turns = spark.createDataFrame([(1, 1, "assistant", tricky), (1, 0, "user", None), (2, None, None, "x")],
                                  "conv_id bigint, turn int, role string, text string")
    listed = spark.createDataFrame([(3, [("user", "hi"), ("assistant", tricky)]), (4, None), (5, [])],
                                   "conv_id bigint, messages array<struct<role:string,content:string>>")
    mixed = spark.createDataFrame([(6, "q", "a", None, None, None, 1), (7, None, None, "do", None, "done", 2), (8, None, None, "do", "it", "ok", 3)],
                                  "conv_id bigint, prompt string, response string, instruction string, input string, output string, segments int")
    formatted = chat.format_chats(turns, listed, mixed)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_chats(formatted).collect()}
    assert got == {1: [("user", ""), ("assistant", tricky)], 2: [("", "x")], 3: [("user", "hi"), ("assistant", tricky)], 4: [], 5: [],
                   6: [("user", "q"), ("assistant", "a")], 7: [("user", "do"), ("assistant", "done")],
                   8: [("user", "do\n\nit"), ("assistant", "ok")]}
    digest = {r.conv_id: r for r in chat.chat_digests(formatted).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest() and digest[1].loss_chars == len(tricky)
    assert digest[4].n_turns == 0


def test_chats_keep_their_turns_beside_other_known_fields(spark):
    # Made-up turns.
    said, pair = [("user", "hi"), ("assistant", "yes")], [("human", "hi"), ("gpt", "yes")]
    listed, told = "array<struct<role:string,content:string>>", "array<struct<from:string,value:string>>"
    sources = [
        ([(1, "do", "it", "ok", "do it ok")], "conv_id int, instruction string, input string, output string, text string"),
        ([(2, "hi", said), (3, "hi", None)], f"conv_id int, prompt string, messages {listed}"),
        ([(4, "be kind", pair), (5, None, pair), (6, "be kind", [("system", "be brief"), *pair])], f"conv_id int, system string, conversations {told}"),
        ([(7, 0, "user", "hi", "x", "y", "z"), (7, 1, "assistant", "yes", None, "y", None)],
         "conv_id int, turn int, role string, text string, input string, system string, prompt string"),
        ([(8, "hi", "yes", [])], f"conv_id int, prompt string, response string, messages {listed}"),
    ]
    formatted = chat.format_chats(*[spark.createDataFrame(rows, schema) for rows, schema in sources])
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_chats(formatted).collect()}
    assert got == {1: [("user", "do\n\nit"), ("assistant", "ok")], 2: said, 3: [], 4: [("system", "be kind"), *said], 5: said,
                   6: [("system", "be brief"), *said], 7: said, 8: said}


def test_pages_show_what_readers_see():
    page = ("<title>no</title><h1>A &amp; B</h1><p>one <b>two</b><p>three<br>four<ul><li>x<li>y<ol><li>z</ol></ul>"
            "<table><tr><th>Name<th>N<tr><td>longer<td>1</table><div hidden>no</div><script>if (a<b) no</script><pre>a\n  b</pre>1 < 2")
    assert pages.visible_text(page) == "A & B\n\none two\n\nthree\nfour\n\n- x\n- y\n  1. z\n\nName    N\nlonger  1\n\na\n  b\n\n1 < 2"
    assert pages.visible_text('<p class="menu hidden">a<p title="display: none">b<p style="color:red; Display : none">no</p><p HIDDEN>no') == "a\n\nb"
    spanned = "<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>"
    assert pages.visible_text(spanned) == "ab     c\n1   2  3"
    assert [pages.visible_text(t) for t in (None, "", "plain", "<p", "</p></td><td>x", "<!-- open")] == ["", "", "plain", "<p", "x", ""]


def test_heads_without_an_end_tag_hide_no_text():
    head = "<html><head>\n<meta charset=utf-8><title>T</title> <style>p {}</style><script>no</script><template><p>no</template>\n"
    for body in ("<p>Hello</html>", "Hello", "<br>Hello", "</head><p>Hello", "<body>Hello", "<head><div>Hello"):
        assert pages.visible_text(head + body).strip() == "Hello"


def test_styles_of_other_names_and_text_between_cells_are_shown():
    assert pages.visible_text('<p style="backface-visibility:hidden">a<p style="color:red; visibility:hidden">no<p style="/* */display:none">no') == "a"
    assert pages.visible_text("<table>Note<tr><td>x<td>y</table>z") == "Note\nx  y\n\nz"


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    seeds = rng.normal(size=(12, 16))
    rows = [(i, [float(np.float32(x)) for x in seeds[i % 12] + rng.normal(size=16) * 0.09 * (i % 3)], i % 2) for i in range(150)]
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(0, 30, 2)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, rows[0][1], None), (303, [None] + rows[0][1][1:], 0), (304, [float("nan")] * 16, 0), (305, [1.0, 2.0], 0)]
    unit = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows}
    near = lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.98
    want = groups_by_hand(unit, near)
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(table).collect()}
    links = {i: sum(near(unit[i], unit[j]) for j in unit if j != i) for i in unit}
    assert got == {i: (links[i], want[i], want[i] == i) for i in unit} | {i: (0, i, True) for i, _, _ in odd}


def test_grades_and_toxicity_on_held_out_rows(spark):
    # Made-up words stand for abuse and for junk.
    rng = random.Random(8)
    texts, grades = {}, {}
    for k in range(600):
        grades[k] = k % 3
        texts[k] = prose(rng, 60) + {0: " ### ### $$$", 1: " vilefool", 2: ""}[grades[k]] + " " + prose(rng, 30)
    docs = table(spark, texts | {900: None, 901: "", 902: prose(rng, 50_000)})
    rated = spark.createDataFrame([(k, g, int(g == 1)) for k, g in grades.items() if k < 400] + [(5000, 1, 1), (1, None, None)],
                                  "doc_id bigint, grade int, toxic int")
    model = quality.fit_quality(docs, rated, 3)
    graded = {r.doc_id: r for r in quality.grade_texts(docs, model).collect()}
    assert np.all(np.diff(model.thresholds) > 0) and len(graded) == 603
    assert all(graded[k].selected == (grades[k] > 0) and abs(graded[k].expected_grade - grades[k]) < 0.6 for k in range(400, 600))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, rated))
    found = {r.doc_id: r for r in scored.collect()}
    assert all(found[k].predicted == (grades[k] == 1) for k in range(400, 600)) and found[900].predicted == 0
    blank = toxicity.fit_toxicity(docs, rated.limit(0))
    assert toxicity.score_toxicity(docs, blank).where("predicted = 1 or score is null").count() == 0
    assert quality.grade_texts(docs, quality.fit_quality(docs, rated.limit(0), 3)).where("not selected").count() == 0


def test_rare_classes_are_learned_from_a_small_sample(spark):
    # Made-up words stand for abuse and for a rare language.
    rng = random.Random(15)
    toxic, rare = set(range(0, 4000, 400)), set(range(7, 4000, 400))
    texts = {k: prose(rng, 20) + " vilefool" * (k in toxic) for k in range(4000)} | {5000: prose(rng, 20) + " vilefool", 5001: prose(rng, 20)}
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, int(k in toxic)) for k in range(4000)], "doc_id bigint, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, rows=400)).where("predicted = 1").collect()
    assert {r.doc_id for r in found} == toxic | {5000}

    def words(ends):
        return " ".join(rng.choice(WORDS) + rng.choice(ends) for _ in range(40))

    ends = {"xx": ("ung", "keit", "lich"), "yy": ("eau", "tion", "oux"), "zz": ("ski", "owicz", "aja")}
    rows = [(k, words(ends[lang]), lang) for k in range(4000) for lang in ["zz" if k in rare else ("xx", "yy")[k % 2]]]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), rows=300)
    named = language.identify_languages(table(spark, {k: words(e) for k, e in enumerate(ends.values())}), model).collect()
    assert {r.doc_id: r.lang_pred for r in named} == dict(enumerate(ends))


def test_correlated_voters_count_once():
    rng = np.random.default_rng(9)
    truth = rng.random(4000) < 0.2
    good = (rng.random((4000, 3)) < np.where(truth, 0.8, 0.05)[:, None]).astype(np.float32)
    copied = np.repeat((rng.random((4000, 1)) < np.where(truth, 0.5, 0.3)[:, None]).astype(np.float32), 8, axis=1)
    rated = np.where(rng.random(4000) < 0.05, ~truth, truth).astype(float)
    posterior = toxicity.label_posteriors(np.hstack([good, copied]), rated, rater_accuracy=0.9)
    assert ((posterior > 0.5) == truth).mean() > (rated == truth).mean()


def test_languages_of_mixed_text(spark):
    rng = random.Random(10)
    ends = {"xx": ("ung", "keit", "lich"), "yy": ("eau", "tion", "oux")}

    def words(lang, n):
        return " ".join(rng.choice(WORDS) + rng.choice(ends[lang]) for _ in range(n))

    rows = [(k, words(lang := ("xx", "yy")[k % 2], 40), lang) for k in range(200)]
    model = language.fit_languages(spark.createDataFrame(rows + [(900, None, "xx"), (901, "a", None)], "doc_id bigint, text string, lang string"), steps=40)
    texts = {0: words("xx", 30), 1: words("yy", 5000), 2: words("xx", 60) + " " + words("yy", 20), 3: None, 4: "", 5: "12 – 3"}
    found = {r.doc_id: r for r in language.identify_languages(table(spark, texts), model).collect()}
    assert [found[k].lang_pred for k in range(6)] == ["xx", "yy", "xx", "und", "und", "und"]
    assert abs(found[2].switched - 0.25) < 0.05 and found[0].score > 0.9 and found[3].score == 0
    none = language.fit_languages(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert language.identify_languages(table(spark, texts), none).where("lang_pred <> 'und'").count() == 0


def test_languages_are_learned_from_whole_texts(spark):
    """Only the ends of these made-up texts tell their languages apart."""
    rows = [(k, "same words here " * 400 + ("xilu zoka " if k % 2 else "bepp wadd ") * 60, "ab"[k % 2]) for k in range(40)]
    docs = spark.createDataFrame([*rows, (90, "same " * 100_000 + "xilu", "b"), (91, None, "a")], "doc_id bigint, text string, lang string")
    sample = language.whole_texts(docs, chars=300_000)
    assert set(sample["lang"]) == {"a", "b"} and sample["text"].map(len).sum() <= 300_000
    assert all(sample["text"].iloc[i] in {r[1] for r in rows} for i in range(len(sample)))
    model = language.fit_languages(docs, steps=60)
    asked = spark.createDataFrame([(1, "xilu zoka"), (2, "bepp wadd bepp")], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(asked, model).collect()} == {1: "b", 2: "a"}


def test_very_long_white_space_has_the_same_ids():
    words = packing.word_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a" + " " * 1_200_000 + "b", "\t \n" * 200_000 + ".", "\n" * 19_999 + "x"):
        assert words.text(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_few_ratings_and_many_unrated_documents_beat_the_ratings_alone(spark):
    """Made-up words stand for abuse. Toxic texts hold a few of them, so that rated texts show what others mean."""
    rng = random.Random(16)
    abuse = [f"vile{a}{b}" for a in "abcdef" for b in "uvwxyz"]
    toxic = {k: k % 5 == 0 for k in range(4000)}
    texts = {k: prose(rng, 30) + " " + " ".join(rng.choices(abuse, k=6) if bad else rng.choices(abuse, k=rng.random() < 0.05)) for k, bad in toxic.items()}
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, int(toxic[k])) for k in range(0, 4000, 19)], "doc_id bigint, toxic int")
    unseen = {k for k in toxic if k % 19}

    def right(model):
        return sum(r.predicted == toxic[r.doc_id] for r in toxicity.score_toxicity(docs, model).collect() if r.doc_id in unseen)

    alone = docs.join(labels, "doc_id", "left_semi")
    assert right(toxicity.fit_toxicity(docs, labels)) > right(toxicity.fit_toxicity(alone, labels))


def test_more_chat_layouts_and_rows_that_fit_none(spark):
    # Made-up turns.
    said = [("user", "hi"), ("assistant", "yes")]
    parts = "array<struct<role:string,content:array<struct<type:string,text:string>>>>"
    sources = [
        ([(1, "hi", "yes")], "conv_id int, instruction string, response string"),
        ([(2, "hi", None, "yes"), (3, "hi", "so", "yes")], "conv_id int, instruction string, context string, response string"),
        ([(4, said)], "conv_id int, dialog array<struct<role:string,content:string>>"),
        ([(5, ["hi", "yes"])], "conv_id int, dialog array<string>"),
        ([(6, [("user", [("text", "h"), ("image", None), ("text", "i")]), ("assistant", [("text", "yes")])])], f"conv_id int, messages {parts}"),
    ]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in sources]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_chats(chat.format_chats(*frames)).collect()}
    assert got == {1: said, 2: said, 3: [("user", "hi\n\nso"), said[1]], 4: said, 5: said, 6: said}
    odd = spark.createDataFrame([(7, "hi", None), (8, "hi", None), (9, "hi", "yes")], "conv_id int, prompt string, response string")
    assert [tuple(r) for r in chat.rows_without_layout(odd).collect()] == [("conv_id, prompt", 2)]
    assert sum(r.rows for f in frames for r in chat.rows_without_layout(f).collect()) == 0


def test_short_items_remove_only_documents_without_other_words(spark):
    docs = table(spark, {1: "some words and paris too", 2: "Paris", 3: "in paris it is one two three four five or so", 4: "two three"})
    items = spark.createDataFrame([(1, "Paris"), (2, "one two three four five")], "item_id bigint, text string")
    found = decontaminate.benchmark_overlaps(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (3, 2)}
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, found).collect()} == {1, 4}
