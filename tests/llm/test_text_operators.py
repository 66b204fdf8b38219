"""The text operators on small rows that the tests build. All texts and personal data are made up."""

import math
import time
import zlib
from importlib.resources import files as resources

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm import codes, html, jaccard, language, licenses, neighbours, personal, pieces, templates, toxicity
from barlake.llm.components import connected_components
from barlake.session import scratch_path

ODD = [None, "", " ", "a", "Hello wörld\nIt is  a ▁ test 😀 ", "\tTabs\tand\n\nbreaks \x1c", "x" * 30_000]


def table(spark, texts):
    """Rows with an id and a text, and columns whose names the operators use inside."""
    rows = [(i, t, "row", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, node int")


def by_id(df):
    return {r[0]: r[1:] for r in df.collect()}


def test_extracted_pages_keep_their_rows(spark):
    rows = [(1, "<p>a</p>", "x"), (1, "<p>a</p>", "x"), (None, None, None), (2, "<p>" + "long " * 200_000, "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted(((r.page_id, len(r.text)) for r in html.extract_text(pages).collect()), key=str)
    assert found == [(1, 1), (1, 1), (2, 999_999), (None, 0)] and html.extract_text(pages.limit(0)).count() == 0


def test_token_files_round_trip(spark, tokenizers):
    from tokenizers import Tokenizer

    texts = ODD + ["the cat sat. The cat sat"] * 3 + ["it's \x02! no, 'll\nwe_do... \nÉté<|endoftext|>,x ÷a½ a÷"]
    path = scratch_path(spark, "ids")
    file = f"{tokenizers}/byte_bpe_50k.json"
    codes.write_codes(table(spark, texts), path, file, end_id=2)
    start = 0
    for (doc, at, ids), text in zip(sorted(map(tuple, codes.read_codes(spark, path, 5).collect())), texts, strict=True):
        own = [*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 2]
        assert (at, np.frombuffer(ids, "<u4").tolist()) == (start, own), doc
        start += len(own)
    empty = scratch_path(spark, "ids")
    codes.write_codes(table(spark, []), empty, file, end_id=2)
    assert codes.read_codes(spark, empty).count() == 0


def test_byte_encoder_learns_each_word_once(tokenizers, monkeypatch):
    encoder = codes.ByteWordEncoder(f"{tokenizers}/byte_bpe_50k.json")
    stems, whole, seen = encoder._stems, encoder._whole, []
    monkeypatch.setattr(encoder, "_stems", lambda words: seen.extend(words.to_pylist()) or stems(words))
    monkeypatch.setattr(encoder, "_whole", lambda texts: seen.extend(texts) or whole(texts))
    texts = ["a cat, a cat.\n\nThe cat; a cat", "a cat! The cat"]
    found = list(encoder.texts(pa.array(texts), size=1))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [encoder.tokenizer.encode(t).ids for t in texts]
    assert sorted(seen) == sorted(["a", " cat", ",", " a", ".", "\n", "\nThe", ";", "!", " The"])


def test_byte_encoder_matches_the_library_on_any_white_space(tokenizers):
    encoder = codes.ByteWordEncoder(f"{tokenizers}/byte_bpe_50k.json", limit=20)
    parts = [*" \n\t\r\v\0\x02\x1c\x85\xa0\u2003\u3000", " ", "\n", "the", "Été", "÷", ",", "'s", "12", "😀", "<|endoftext|>", "漢字", "e\u0301"]
    draws = np.random.default_rng(1)
    texts = ["".join(draws.choice(parts, n)) for n in draws.integers(0, 9, 20_000)]  # made up for the test
    own = [e.ids for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.texts(pa.array(texts), size=5_000)] == own
    assert list(encoder.texts(pa.array([None, ""], pa.string()))) == [b"", b""]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_codes_give_any_token(n):
    ids = np.random.default_rng(n).choice([0, 255, 256, 65_535, 65_536, 2**32 - 1], n).astype(np.uint32)
    segment = codes.Segment(codes.segment_bytes(np.array([7]), np.array([n]), ids))
    assert [segment[i] for i in range(n)] == ids.tolist()
    for a, b in [(0, n), (n // 3, n // 2), (n, n)]:
        assert codes.tokens(segment.levels, a, b).tolist() == ids[a:b].tolist()


def test_pieces_match_the_library_and_cover_the_source(spark, tokenizers):
    codec = pieces.PieceCodec(f"{tokenizers}/piece_bpe_32k.model")
    found = by_id(pieces.encode_pieces(table(spark, ODD), f"{tokenizers}/piece_bpe_32k.model"))
    for i, text in enumerate(ODD):
        ids, ends, decoded = found[i]
        own = codec.model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == own and decoded == codec.model.decode(own)
        ends = np.frombuffer(ends, "<u4")
        assert (np.diff(ends.astype(int)) >= 0).all() and ends[-1] == len((text or "").encode())


def test_character_map_takes_the_longest_key():
    # Two rules in the compiled form: "a" becomes "x", "ab" becomes "y z".
    units = np.zeros(1024, "<u4")
    offset = 1 << 8
    units[0] = offset << 10
    a = offset ^ ord("a")
    units[a] = ord("a") | 1 << 8 | (512 << 10)
    leaf = a ^ 512
    units[leaf] = 0x80000000
    b = leaf ^ ord("b")
    units[b] = ord("b") | 1 << 8 | (256 << 10)
    units[b ^ 256] = 0x80000000 | 2
    rules = pieces.CharacterMap(units.nbytes.to_bytes(4, "little") + units.tobytes() + b"x\0y z\0")
    assert rules.longest(b"abc", 0) == (2, b"y z") and rules.longest(b"ac", 0) == (1, b"x") and rules.longest(b"c", 0) is None
    normal, align = pieces.Normalizer(rules, dummy_prefix=True, trim_spaces=True)(" cab  a ")
    assert normal.decode() == "▁cy▁z▁x" and align[0] == 1 and align[-1] == 7


def test_nearest_neighbours_against_all_pairs(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 24)).tolist()
    vectors[7] = vectors[8] = vectors[0]  # ties
    odd = [None, [0.0] * 24, [math.nan] * 24, [None] * 24, [1.0] * 3, []]
    rows = [(i, v) for i, v in enumerate(vectors + odd)] + [(3, vectors[3])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, shard_rows=400, query_rows=10).collect()
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = x @ x[q]
        scores[q] = -2
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-scores)[:5].tolist()))
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0][:2] == [7, 8]
    assert hits >= 0.9 * 5 * 30
    few = neighbours.nearest_neighbours(df.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).collect()
    assert {r["vec_id"] for r in few} == {1, 2}
    assert neighbours.nearest_neighbours(df.where("vec_id > 1499"), F.lit(True)).count() == 0


def test_main_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><div class="top menu"><a href=x>Home</a></div>
      <main><h1>A &amp; B</h1><p>First   paragraph<br>goes on.</p><script>var a = "</p>";</script><p>x.</p>
      <aside>Ad</aside><p>Last one, with a <a href=y>link</a>.</p></main>
      <section id="comments"><p>I disagree.</p></section><footer>&copy;</footer>"""
    assert html.main_text(page) == "A & B\nFirst paragraph goes on.\nx.\nLast one, with a link."
    for holder in ('body class="no-sidebar"', 'main class="with-sidebar"', 'article class="post comments-open"'):
        assert html.main_text(f"<{holder}><p>Body text.</p></{holder.split()[0]}>") == "Body text."
    links = "".join(f"<li><a href=x>{i}</a></li>" for i in range(5))
    text = f"<article><h1><a href=x>Title</a></h1><ul>{links}</ul><p>Body text.</p><section class=comments><article class=comment>Nice!</article></section></article>"
    assert html.main_text(text) == "Title\n0\n1\n2\n3\n4\nBody text."
    plain = f"<div id=content><p>{'Text ' * 400}</p><div class='ad-box'>Buy</div><aside>x</aside><p>The end.</p></div><div class='site-footer'>Imprint</div>"
    assert html.main_text(plain).endswith("Text\nThe end.")
    for broken in ("<a ", "<script ", "<a '\"", "< ", "<!", "<a b=\"", "</"):
        start = time.process_time()
        html.main_text(broken * (1_000_000 // len(broken)))
        assert time.process_time() - start < 3, broken
    assert html.main_text(None) == html.main_text("") == html.main_text("<p></p>") == ""
    long = "<p>A paragraph of some length.</p>" * 50
    assert html.main_text(f"<article>{long}<div class='ad'>Buy</div><p>The end.</p></article><aside>x</aside><p>Bye</p>").endswith("length.\nThe end.")


def plain_groups(texts):
    """Components by comparing all pairs of word sets."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({b" ".join(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_radius_when_the_first_vectors_are_copies():
    vectors = np.random.default_rng(5).normal(size=(2000, 16))
    vectors[:400] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert neighbours.BinaryCodes.learn(vectors, 5, rounds=3).radius > 10


def test_near_duplicates_against_all_pairs(spark):
    random = np.random.default_rng(2)
    words = [f"w{i}" for i in range(3000)]
    texts = list(ODD) + ["A b", "a  B", "only four words here", "Only four\nwords here"]
    passage = " ".join(random.choice(words, 40))
    for _ in range(12):
        base = random.choice(words, random.integers(20, 150)).tolist()
        for _ in range(8):
            copy = list(base)
            for _ in range(random.integers(0, 6)):
                copy[random.integers(len(copy))] = str(random.choice(words))
            texts.append(" ".join(copy[random.integers(0, 5) :]))
        texts.append(passage + " " + " ".join(random.choice(words, 12)))
    found = by_id(jaccard.near_duplicates(table(spark, texts)))
    assert {i: (n, c) for i, (n, c, _) in found.items()} == plain_groups(texts)
    assert jaccard.near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("tile", [1000, 7])
def test_every_link_of_near_copies_is_counted(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard, "TILE_SETS", tile)
    random = np.random.default_rng(4)
    texts = ["", "one two", "one two", "far away from all other texts here"]
    for n in (2, 3, 30):
        base = [f"{n}w{i}" for i in range(130)]
        for _ in range(n):
            at = int(random.integers(120))
            texts.append(" ".join(base[:at] + [f"x{len(texts)}"] + base[at + 1 + int(random.integers(9)) :]))
    texts.append(texts[-1].upper())
    sets = [frozenset(jaccard.shingles(t).tolist()) for t in texts]
    linked = [{b for b in sets if a and b and a != b and 100 * len(a & b) >= 75 * len(a | b)} for a in sets]
    found = by_id(jaccard.near_duplicates(table(spark, texts)))
    assert {i: n for i, (_, _, n) in found.items()} == {i: len(x) for i, x in enumerate(linked)}
    assert max(map(len, linked)) > 10


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = by_id(connected_components(spark.createDataFrame(links, "a long, b long")))
    assert found == {i: (0,) for i in range(41)} | {i: (100,) for i in range(100, 120)}


def test_languages(spark):
    # Invented words with the letters of two made-up languages.
    random = np.random.default_rng(3)

    def text(parts, n=60):
        return " ".join("".join(random.choice(parts, 3)) for _ in range(n))

    rows = [(i, text(["ka", "lo", "mi"]) if i % 2 else text(["sch", "ung", "er"]), "aa" if i % 2 else "bb") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, "123 !", None), (61, None, "aa")], "doc_id long, text string, lang string")
    found = by_id(language.identify(docs, language.learn_profiles(docs.where("doc_id < 30"))))
    assert all(found[i][0] == lang for i, _, lang in rows)
    assert found[60] == found[61] == ("und", 0.0)
    assert by_id(language.identify(docs, language.learn_profiles(docs.limit(0))))[1] == ("und", 0.0)


def test_leaks_with_other_slots(spark):
    item = "If Anna has 12 kg of apples and gives 12 kg of them to Bert then how many apples are left over for Anna"
    same = item.replace("12", "30").replace("Bert", "Carl")
    mixed = item.replace("12", "30", 1)  # one slot filled in two ways is another question
    docs = table(spark, ["so, " + item, "well " + same + " she asked", "well " + mixed, "apples are left over for all of us today", None, ""])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = templates.find_leaks(docs, bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 1), (1, 1)}
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_leaks_of_items_full_of_slots(spark):
    # Made-up questions: one has no window with few slots, the other has some.
    dense, partly = "Sort 8 3 5 1 9 2 7 4 in ascending order", "Add 4 6 8 9 and then tell us how many of the pears are left"
    docs = table(spark, [f"we read: {dense}. Then we left", "so " + partly.replace("8", "5") + " she said", "sort 8 3 5 and 2 7 4 in any order you like today"])
    bench = spark.createDataFrame([(1, dense), (2, partly)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in templates.find_leaks(docs, bench).collect()} == {(0, 1), (1, 2)}


def test_leaks_with_names_that_begin_sentences(spark):
    # Made-up questions.
    item = "Tom has 5 apples. Tom buys 7 more. How many apples does Tom have?"
    prose = "The old boat lay by the river all winter. The children came to paint it in spring"
    other = item.replace("Tom", "Anna").replace("5", "6").replace("7", "9")
    mixed = other.replace("Anna", "Bert", 1)  # one name filled in two ways is another question
    docs = table(spark, [other, "so: " + item, mixed, prose.replace("The", "An", 1)])
    bench = spark.createDataFrame([(1, item), (2, prose)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in templates.find_leaks(docs, bench).collect()} == {(0, 1), (1, 1), (3, 2)}


def test_personal_data(spark):
    card = "4111 1111 1111 1111"
    texts = [f"mail a.b@c.example or +1 (555) 010-9999, from 10.0.0.255 pay {card}", "256.1.1.1 x@y 4111 1111 1111 1112", None, ""]
    base = [personal.pattern_spans(t or "") for t in texts]
    assert [s[2] for s in base[0]] == ["email", "phone", "ip", "card"] and base[1:] == [[], [], []]
    training = table(spark, [f"call +1 (555) 010-{i:04d} or a{i}@b.example in {i} days, version 2.0" for i in range(300)])
    field = personal.learn_field(training)
    assert [s[2] for s in field.spans("or call 1 (555) 010-1234 today")] == ["phone"]
    assert not list(field.spans("in 14 days, version 3.1"))
    found = by_id(personal.find_personal(table(spark, texts), field))
    assert [tuple(s) for s in found[0][0]] == base[0] and found[2] == ([], [])
    masked = personal.mask_personal(table(spark, texts), field)
    assert masked.columns == ["doc_id", "text", "id", "node"]
    assert by_id(masked)[0][0] == "mail [email] or [phone], from [ip] pay [card]" and by_id(masked)[2][0] is None
    nothing = personal.learn_field(table(spark, []))
    assert list(nothing.spans("1 (555) 010-1234")) == []


def test_personal_data_in_long_lists():
    # Made-up numbers. The weights take runs of ten to thirteen digits in three words for phone numbers.
    field = personal.SpanField(np.zeros((len(personal.features("", 0)), len(personal.KINDS) + 1)))
    field.weights[0, 1:] = -20.0
    field.weights[8, 1 + personal.KINDS.index("phone")] = 40.0
    numbers = [f"555 010 {i:04d}" for i in range(1000, 1150)]
    text = "\n".join(numbers)
    assert [text[a:b] for a, b, _ in sorted(field.spans(text))] == numbers


def test_toxicity(spark):
    # Made-up texts; the word "blorp" plays the insult.
    random = np.random.default_rng(4)
    rows = [(i, " ".join([*random.choice(["one", "two", "six"], 20), *(["you", "blorp"] if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.where("doc_id < 600"))
    assert "blorp" in model.lexicon
    found = by_id(toxicity.score_toxicity(docs, model))
    assert all((found[i][0] >= 0.5) == bool(toxic) for i, _, toxic in rows[600:]) and 0 <= found[900][0] < 0.5
    unlearned = toxicity.learn_toxicity(docs, docs.limit(0))
    assert by_id(toxicity.score_toxicity(docs.limit(3), unlearned)).popitem()[1] == (0.0,)


def test_toxicity_counts_all_capitals_and_obfuscated_words():
    # Made-up words, none of which is in the (empty) lexicon.
    found = toxicity.features("BLRGH YRTS hello y0u st@rk ab 12 c3", {})
    assert found[6] == 9 / 24 and found[8] == 2 / 8
    assert toxicity.features("ÉTÉ été", {})[6] == 3 / 7


def test_licenses(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "x = 1"), ("a/b/c/COPYING", "Licensed under CC BY-NC 4.0."),
        ("a/b/c/d/y.py", None), ("a/z.py", "# Licensed under the Apache License, Version 2.0"), ("q.py", "a licence to speak"), (None, ""),
    ]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")))
    assert {k: (v[0], v[2]) for k, v in found.items()} == {
        "a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a/LICENSE"), "a/b/c/COPYING": ("CC-BY-NC-4.0", None),
        "a/b/c/d/y.py": ("CC-BY-NC-4.0", "a/b/c/COPYING"), "a/z.py": ("Apache-2.0", None), "q.py": (None, None), None: (None, None),
    }


def test_whole_license_texts_and_headers(spark):
    # The copyright lines are made up.
    def full(name):
        return (resources("barlake.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")

    header = """/* Sorts widgets.
 *
 * Copyright (C) 2020 Acme
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */
int main() { return 0; }
"""
    mine = "Copyright (c) 2020 Acme. All rights reserved.\n\n"
    rows = [("a.c", header), ("b/LICENSE", mine + full("BSD-3-Clause")), ("b/x.py", "x = 1"), ("c/LICENSE", full("MIT")), ("d/COPYING", full("GPL-2.0"))]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")))
    assert {k: v[0] for k, v in found.items()} == {"a.c": "GPL-2.0", "b/LICENSE": "BSD-3-Clause", "b/x.py": "BSD-3-Clause", "c/LICENSE": "MIT", "d/COPYING": "GPL-2.0"}


def test_checksums_of_written_ids():
    assert zlib.crc32(codes.tokens(codes.pack(np.array([1, 70_000])), 0, 2).tobytes()) == zlib.crc32(np.array([1, 70_000], "<u4").tobytes())


def test_benchmark_copies_in_any_letter_case(spark):
    item = "Tom has 5 apples. Tom buys 7 more. How many apples does Tom have?"
    texts = [item, item.lower(), item.upper(), item.title(), "so " + item.lower() + " yes", "An apple a day keeps the doctor away, says Tom, who has none at all."]
    found = templates.find_leaks(table(spark, texts), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["share"], r["word"]) for r in found.collect()) == [(0, 1.0, 0), (1, 1.0, 0), (2, 1.0, 0), (3, 1.0, 0), (4, 1.0, 1)]
