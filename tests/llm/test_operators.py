"""Each operator against a brute-force version, a round trip or held-out accuracy.

All names, addresses, numbers and tokens below are made up for the tests.
"""

from __future__ import annotations

import gc
import hashlib
import math
import os
import random
import re
import textwrap
import time
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import (bitslices, cover_tree, graph, jaccard, language, licenses, mixing, packing, pii, pivots, prefix_trie,
                            segmentation, suffix_tree, toxicity)

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "ﬁn \x1c odd ▁ spaces  here\r\n", "x" * 5000, "日本語 テキスト", "a b c d"]


def documents(spark, texts, first=1):
    rows = [(i, t, "clash") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, word string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentences(rng, n, vocabulary, low=20, high=80):
    return [" ".join(rng.choices(vocabulary, k=rng.randint(low, high))) for _ in range(n)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300)]
    found = {r.id: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {300: 300, 301: 300}


def brute_groups(texts):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = sentences(rng, 60, words)
    for base in texts[:12]:
        for changes in (0, 1, 1, 2, 3):
            copy = base.split()
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ODD_TEXTS
    found = jaccard.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(dict(enumerate(texts, 1)))
    assert len(found) == len(texts)


def test_count_tree_keeps_every_pair_above_the_threshold():
    rng = np.random.default_rng(1)
    counts = rng.poisson(2, (200, jaccard.GROUPS))
    counts[100:] = np.maximum(counts[:100] + rng.integers(-1, 2, (100, jaccard.GROUPS)) * (rng.random((100, jaccard.GROUPS)) < 0.1), 0)
    sizes = counts.sum(axis=1)
    tree = jaccard.CountTree(counts, sizes)
    for a in range(200):
        bound = np.minimum(counts, counts[a]).sum(axis=1)
        assert set(tree.candidates(counts[a], sizes[a], sizes >= 0)) == set(np.flatnonzero(jaccard.reaches(bound, sizes[a], sizes)))


def test_blocks_of_a_hot_cell_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 200)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(40):
        copy = list(base)
        copy[rng.randrange(60)] = f"x{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    texts = {i: t for i, t in enumerate(texts, 1)}
    found = jaccard.near_duplicates(documents(spark, texts.values())).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts)


def test_a_block_of_short_near_copies_is_searched_in_little_time():
    rng = np.random.default_rng(4)
    shared = rng.integers(1, 2**63, 20, np.uint64)
    sets = [np.sort(np.r_[shared, rng.integers(1, 2**63, 2, np.uint64)]) for _ in range(jaccard.BLOCK_DOCUMENTS)]
    ids, every = np.arange(len(sets)), np.ones(len(sets), bool)
    started = time.process_time()
    links = jaccard.link_block(ids, ids, every, every, sets)
    assert len(links) == len(sets) - 1 and time.process_time() - started < 2


def odd_vectors(rng):
    rows = [(i, rng.normal(size=8).tolist(), int(i % 2)) for i in range(1, 121)]
    rows += [(200 + i, (np.array(rows[i][1]) * 3 + rng.normal(scale=0.02, size=8)).tolist(), rows[i][2]) for i in range(60)]
    rows += [(300, None, 1), (301, [0.0] * 8, 1), (302, [math.nan] * 8, 1), (303, [None] * 8, 1), (304, [], 1),
             (305, rows[0][1], None), (306, [math.inf] + [1.0] * 7, 1), (307, [1e200] * 8, 1), (308, [1.0] * 8, 1)]
    return rows


VECTORS = "vec_id bigint, embedding array<double>, label int"


def test_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivots, "BLOCK_ROWS", 7)
    rows = odd_vectors(np.random.default_rng(2))
    found = {r.vec_id: r for r in pivots.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    units = {i: (np.array(v) / max(map(abs, v)), g) for i, v, g in rows
             if v and g is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = Counter()
    for a, (x, g) in units.items():
        for b, (y, h) in units.items():
            if a != b and g == h and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.93:
                links[a] += 1
    assert len(found) == len(rows)
    got = sum(r.n_links for r in found.values())
    assert all(found[i].n_links <= links[i] for i in found) and got >= 0.9 * sum(links.values())
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_a_large_group_of_noisy_copies_keeps_its_links(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1800] = vectors[0] + rng.normal(scale=0.22, size=(1800, 64))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum() - len(units)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], VECTORS)
    found = pivots.near_duplicate_vectors(df).agg(F.sum("n_links")).first()[0]
    assert 0.95 * links <= found <= links and links > 1_000_000


def test_links_among_vectors_that_all_point_one_way(spark):
    rng = np.random.default_rng(6)
    units = rng.normal(size=(1500, 32))
    units /= np.linalg.norm(units, axis=1)[:, None]
    units[1000:] = units[:500] + rng.normal(scale=0.05, size=(500, 32))
    shifted = units + 2.4 * np.eye(32)[0]  # a typical cosine of about 0.85
    shifted /= np.linalg.norm(shifted, axis=1)[:, None]
    cosines = shifted @ shifted.T
    threshold = 0.985
    want = (cosines >= threshold).sum() - len(cosines)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(shifted)]
    found = pivots.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), threshold=threshold).collect()
    assert np.median(cosines) > 0.8 and 0.9 * want <= sum(r.n_links for r in found) <= want


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bitslices, "BLOCK_ROWS", 50)
    rows = odd_vectors(np.random.default_rng(4))
    rows += [(400 + i, rows[5][1], 0) for i in range(30)]  # ties
    df = spark.createDataFrame(rows, VECTORS)
    found = bitslices.top_matches(df, df.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v, _ in rows
             if v and None not in v and np.isfinite(v).all() and max(map(abs, v)) < 1000}
    want = []
    for q in sorted(i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == want


def test_top_matches_of_large_components(spark):
    rows = [(1, [3e7, -1.0]), (2, [2e7, 5.0]), (3, [-1e7, 0.5]), (4, [0.25, 3e7])]
    vectors = spark.createDataFrame([*rows, (5, [4e7, 0.0])], "vec_id bigint, embedding array<double>")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    want = [(q, r, i, s) for q in whole for r, (s, i) in enumerate(
        sorted(((sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q), key=lambda x: (-x[0], x[1])), 1)]
    assert sorted(map(tuple, bitslices.top_matches(vectors, vectors).collect())) == sorted(want)


def test_packing_places_every_piece_without_gaps(spark):
    rng = random.Random(5)
    texts = sentences(rng, 150, ["alpha", "beta's", "Gamma.", "42", "ünder", "don't!"], 1, 900) + ODD_TEXTS
    path = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(documents(spark, texts).repartition(5), path, capacity=512).collect()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in enumerate(texts, 1):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 512)))
        for r in pieces:
            part = ids[r.start:r.start + r.length]
            assert r.start == 512 * r.piece and len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 512 + 1


def test_token_ids_equal_the_tokenizers(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        fast = packing.WordTokenizer(file.read())
    rng = random.Random(12)
    parts = ["SON DAK\u0130KA HABER\u0130.", "\u0130", "<|endoftext|>", "word", "Word.", "...", "e\u0301!", " ", "  ", "\n", "\x1c", "42,", "\u00df?",
             "<", "|>", "\u65e5\u672c", "'s", "(a)", "\u0307", *ODD_TEXTS[3:]]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 8)))
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_tokenizer_goes_with_all_its_words_when_its_task_ends():
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    words.encode("Some words, and more.")
    left = weakref.ref(words)
    gc.disable()
    try:
        del words
        assert left() is None
    finally:
        gc.enable()


def test_packing_tasks_need_one_python_worker_at_a_time(spark, monkeypatch):
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return durable(df)

    durable = packing.durable
    monkeypatch.setattr(packing, "durable", kept)
    packing.pack_documents(documents(spark, ["one two", "three"]), tokenizer("word_bpe_49k.json")).collect()
    assert plans and max(plan.count("MapInArrow") for plan in plans) == 1


def test_packing_goes_on_while_sequences_fit_together(spark):
    # Every task is left with one small sequence among many that take nothing but small ones.
    rows = [(i, 0, 0, 1500 if i % 50 else 500, 0) for i in range(2000)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint").repartition(8)
    packed = packing.pack_pieces(pieces, items_per_task=100).collect()
    assert len(packed) == 2000 and len({r.sequence_id for r in packed}) == 1960


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    tongues = {"aa": ["kala", "maru", "tiko", "pona"], "bb": ["schtung", "werk", "brecht", "zwang"]}
    rows = [(i, " ".join(rng.choices(tongues[t], k=8)), t) for i in range(100) for t in tongues]
    docs = spark.createDataFrame(rows + [(900, "kala", None), (901, None, "aa")], "doc_id int, text string, lang string")
    model = language.fit_language_model(docs.filter("doc_id < 50 or doc_id > 800"))
    found = language.identify_languages(docs.filter("doc_id between 50 and 800"), model).collect()
    assert all(r.lang == r.lang_pred and 0.5 <= r.lang_score <= 1 for r in found)
    odd = language.identify_languages(documents(spark, [None, "", "123 --", "kala"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "aa"] and odd[0].word == "clash"
    nothing = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_every_telling_term_gets_a_weight():
    seen, hits = np.full(20_000, 50.0), np.full(20_000, 50.0)
    hits[10_000:] = 5
    seen[0] = hits[0] = 3
    assert len(toxicity.choose_terms(seen, hits, 2000, 200)) == 9_999


def test_factorization_machine_learns_a_pair_of_terms(spark):
    rng = random.Random(7)
    filler = [f"word{i}" for i in range(40)]
    rows = []
    for i in range(1600):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(filler, k=12) + ["blockhead"] * insult + ["neighbours"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels.filter("doc_id % 4 > 0"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs.filter("doc_id % 4 = 0"), model).collect()}
    assert np.mean([r.toxic_pred == rows[i][2] for i, r in found.items()]) > 0.97
    odd = toxicity.score_toxicity(documents(spark, ODD_TEXTS), model).collect()
    assert all(0 <= r.toxic_score <= 1 for r in odd) and len(odd) == len(ODD_TEXTS)
    untaught = toxicity.fit_toxicity_model(docs, labels.limit(0))
    assert {r.toxic_pred for r in toxicity.score_toxicity(docs, untaught).collect()} == {0}


def test_personal_data_is_replaced_consistently(spark):
    card = "4539 1488 0343 6467"
    text = (f"Mrs. Anna Berg, anna.berg@mail.org, +49 (30) 555-1234, card {card}, host 10.20.30.40, "
            'token = "00ff00ff00ff00ffaa". Order 1234567890123456, version 1.2.3.')
    texts = [text, "Mr Berg and Госпожа Анна Белова know anna.berg@mail.org", None, "", "nothing here", "nothing here"]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in pii.replace_personal_data(docs, "key").collect()}
    new = found[1].text
    for real in ("Anna", "Berg", "anna.berg", "555-1234", card, "10.20.30.40", "00ff00ff00ff00ffaa"):
        assert real not in new
    assert "Order 1234567890123456, version 1.2.3." in new
    shape = re.fullmatch(r'Mrs\. (\w+) (\w+), (\S+@\S+), \+49 \(\d\d\) \d{3}-\d{4}, card (\d{4} \d{4} \d{4} \d{4}), host [\d.]+, '
                         r'token = "[0-9a-f]{18}"\. .*', new)
    assert shape
    digits = [int(d) for d in shape[4] if d != " "][::-1]
    assert sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"Mr (\w+) and Госпожа [А-Яа-я]+ [А-Яа-я]+ know (\S+)", found[2].text).groups() == (shape[2], shape[3])
    assert [found[i].text for i in (3, 4, 5, 6)] == texts[2:] and found[1].word == "clash"
    again = {r.doc_id: r.text for r in pii.replace_personal_data(docs, "other key").collect()}
    assert again[1] != new


def test_cards_and_telephones_beside_other_numbers_are_replaced(spark):
    # All numbers are made up.
    hidden = {"4539 1488 0343 6467 12/27": "4539 1488 0343 6467", "Order 123456 555-123-4567": "555-123-4567",
              "2027 12 4539 1488 0343 6467": "4539 1488 0343 6467", "4539148803436467 123": "4539148803436467",
              "7 192.168.100.200": "192.168.100.200", "45391488 03436467 12/27": "45391488 03436467"}
    found = pii.replace_personal_data(documents(spark, list(hidden)), "key").orderBy("doc_id").collect()
    for (text, real), row in zip(hidden.items(), found):
        before, after = text.split(real)
        assert row.text.startswith(before) and row.text.endswith(after) and real not in row.text, (text, row.text)
    plain = ["2024-01-15 12:30:45", "1 2 3 4 5 6 7 8 9 10 11 12", "3.14159265358979", "x" + "1 2" * 20_000]
    assert [r.text for r in pii.replace_personal_data(documents(spark, plain), "key").orderBy("doc_id").collect()] == plain


def test_personal_data_is_replaced_to_its_end(spark):
    # All names, numbers and secrets are made up.
    phones = ["+49 30 1234567", "+33 1 23 45 67 89", "+7 912 345-67-89", "(555)123-4567", "5551234567", "01 23 45 67 89",
              "030 1234567", "8 (912) 345-67-89", "912 345 678"]
    secrets = ["k3y" * 200, "eyJhbGciOi.eyJzdWIiOiI.c2lnbmF0dXJl", "p$ss!w0rd#2024"]
    names = ["Mrs Anna Maria Schmidt", "Frau Eva Schmidt-Lang", "Herr Jan van der Berg", "Господин Иван Петрович Белов"]
    texts = [f"Call {p}, please." for p in phones] + [f'token = "{s}".' for s in secrets] + [f"{n} is here" for n in names]
    new = [r.text for r in pii.replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()]
    for phone, text in zip(phones, new):
        assert text != f"Call {phone}, please." and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Call {phone}, please.")
    for secret, text in zip(secrets, new[len(phones):]):
        assert text.startswith('token = "') and text.endswith('".') and len(text) == len(f'token = "{secret}".')
        assert not any(secret[k:k + 6] in text for k in range(len(secret) - 5))
    for name, text in zip(names, new[-len(names):]):
        assert text.endswith(" is here") and text.count(" ") == name.count(" ") + 2
        assert not any(part in text for part in re.findall(r"\w+", name)[1:] if part[0].isupper())
    masked = "password: ******** or 0.5551234567"
    assert pii.replace_personal_data(documents(spark, [masked]), "key").first().text == masked


def test_later_mentions_of_a_name_are_replaced_too(spark):
    # All names are made up.
    text = "Mrs Anna Berg called. Later Berg left, and Anna Berg wrote to Bergen. Anna's reply came."
    docs = documents(spark, [text, "Anna left Berg alone."]).selectExpr("*", "1 as spans", "2 as _found", "3 as doc", "4 as `a.b`")
    new = pii.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    given, family = re.match(r"Mrs (\w+) (\w+) called", new[0].text).groups()
    assert new[0].text == text.replace("Anna", given).replace("Bergen", "*").replace("Berg", family).replace("*", "Bergen")
    assert new[1].text == "Anna left Berg alone." and tuple(new[0])[2:] == ("clash", 1, 2, 3, 4)


def test_long_rows_of_numbers_and_names_end_in_time(spark):
    # All numbers and names are made up.
    texts = [" ".join(f"555-{i % 1000:03}-{i % 10_000:04}" for i in range(80_000)), "Mr" + " Abel" * 20_000]
    started = time.monotonic()
    new = [r.text for r in pii.replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert len(new[0]) == len(texts[0]) and "555-001-0001" not in new[0] and "Abel" not in new[1]
    assert time.monotonic() - started < 60


def test_surrogates_stay_distinct_when_the_format_is_small(spark):
    values = [f"1.1.1.{i}" for i in range(1, 200)]
    names = [f"Name{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    entities = spark.createDataFrame([("address", v) for v in values] + [("male", n) for n in names], "kind string, value string")
    found = pii.surrogate_table(entities, "key").collect()
    assert len(found) == 799 == len({r.surrogate for r in found})
    assert not {r.surrogate for r in found} & {r.value for r in found}


def test_segmentations_are_lossless_and_repeatable(spark):
    texts = [*ODD_TEXTS, "The quick brown fox jumps over the lazy dog. " * 40]
    model = tokenizer("piece_bpe_32k.model")
    encoded = segmentation.encode_sampled(documents(spark, texts), model)
    back = {r.doc_id: r.text for r in segmentation.decode_pieces(encoded, model).collect()}
    assert back == dict(enumerate(texts, 1))
    one = {r.doc_id: r.pieces for r in encoded.collect()}
    other = {r.doc_id: r.pieces for r in segmentation.encode_sampled(documents(spark, texts).repartition(4), model).collect()}
    assert one == other
    assert {r.doc_id: r.pieces for r in segmentation.encode_sampled(documents(spark, texts), model, seed=2).collect()} != one


def test_segmentations_follow_the_lattice_weights():
    pieces = {0: b"a", 1: b"b", 2: b"ab", 3: b"aba"}
    weights = {0: 0.5, 1: 0.25, 2: 0.4, 3: 0.1}
    lattice = segmentation.PieceLattice(pieces, {i: math.log(w) for i, w in weights.items()})
    drawn = Counter(tuple(p) for p in lattice.sample([b"aba"] * 20_000, np.arange(20_000), 1))
    paths = {(0, 1, 0): 0.5 * 0.25 * 0.5, (2, 0): 0.4 * 0.5, (3,): 0.1}
    for path, weight in paths.items():
        assert drawn[path] / 20_000 == pytest.approx(weight / sum(paths.values()), abs=0.02)


def test_scores_add_up_and_beat_word_frequencies(spark):
    rng = random.Random(9)
    follow = {f"w{i}": [f"w{(3 * i + k) % 50}" for k in range(3)] for i in range(50)}
    texts = []
    for _ in range(400):
        word, found = rng.choice(list(follow)), []
        for _ in range(rng.randint(5, 60)):
            found.append(word)
            word = rng.choice(follow[word])
        texts.append(" ".join(found))
    texts += ODD_TEXTS
    rows = {r.doc_id: r for r in suffix_tree.score_texts(documents(spark, texts), F.col("doc_id") % 5 == 1).collect()}
    counts = Counter()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts, 1)}
    for i, found in tokens.items():
        if i % 5 != 1:
            counts.update(found)
    total, distinct = sum(counts.values()), len(counts)
    for i, found in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in found)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[w] > 0 for w in found), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in rows.values() if r.held_out and r.n_tokens > 4]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


def brute_tree_scores(texts, held_out, depth=3, smoothing=8.0):
    """Log10 probabilities by a suffix tree in plain dictionaries, and its contexts."""
    rows = {i: ["<start>", *(t or "").lower().encode().split(), "<end>"] for i, t in texts.items()}
    counts = Counter(tuple(r[k:k + n]) for i, r in rows.items() if i not in held_out for n in range(1, depth + 2) for k in range(len(r) - n + 1))
    alone = {run[0]: c for run, c in counts.items() if len(run) == 1 and run[0] != "<start>"}
    total, once = sum(alone.values()), sum(c == 1 and w != "<end>" for w, c in alone.items())
    new_word = (once + 0.5) / (total + 1)
    gains = Counter()
    for i, r in rows.items():
        for k in range(1, len(r) if i not in held_out else 0):
            chance = max(alone[r[k]] - 1, 0.5) / total
            for n in range(1, min(k, depth) + 1):
                context = tuple(r[k - n:k])
                if counts[context] >= 2:
                    longer = (counts[*context, r[k]] - 1 + smoothing * chance) / (counts[context] - 1 + smoothing)
                    gains[context] += math.log(longer / chance)
                    chance = longer
    kept = {context for context, gain in gains.items() if gain > 0}

    def chance_of(word, before):
        chance = alone[word] * (1 - new_word) / total if word in alone else new_word
        for n in range(1, min(len(before), depth) + 1):
            context = tuple(before[-n:])
            if context in kept:
                chance = (counts[*context, word] + smoothing * chance) / (counts[context] + smoothing)
        return chance

    for context in list(kept)[:20]:
        assert sum(chance_of(w, context) for w in [*alone, "<never met>"]) == pytest.approx(1)
    return {i: sum(math.log10(chance_of(r[k], r[:k])) for k in range(1, len(r))) for i, r in rows.items()}, kept


def test_suffix_tree_matches_plain_dictionaries_over_many_blocks_and_shards(spark, monkeypatch):
    rng = random.Random(4)
    pairs = [f"a{i} b{i} c{i % 7}" for i in range(60)]
    texts = [" ".join(rng.choices(pairs, k=rng.randint(1, 30))) for _ in range(150)] + ["only here twice and never again"] * 2 + ODD_TEXTS
    texts = dict(enumerate(texts, 1))
    expected, kept = brute_tree_scores(texts, {i for i in texts if i % 5 == 1})
    half, fewer = brute_tree_scores({i: t for i, t in texts.items() if i < 75}, {i for i in texts if i % 5 == 1})
    assert len(kept) > 1.3 * len(fewer)
    docs = documents(spark, texts.values())
    for block, shard in ((16_000_000, 2_000_000), (3_000, 500)):
        monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", block)
        monkeypatch.setattr(suffix_tree, "SHARD_RUNS", shard)
        found = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
        assert found == pytest.approx(expected, rel=1e-6)


def test_codes_and_counts_take_little_room_and_come_back_whole():
    rng = np.random.default_rng(3)
    codes = np.sort(rng.integers(0, 1 << 40, 10_000).astype(np.uint64))
    steps = np.diff(codes, prepend=np.uint64(0))
    counts = rng.geometric(0.95, 10_000) * (rng.random(10_000) < 0.8)
    counts[::1000] = 1 << np.arange(30, 40)
    # Steps of 2 ** 26.7 on average hold 28.2 bits of information each.
    assert len(suffix_tree._packed(steps)) < 3.6 * len(steps)
    assert len(suffix_tree._packed(counts)) < 0.16 * len(counts)
    for numbers in (steps, counts, counts[:5], counts[:0], np.minimum(counts, 2), rng.random(9).astype(np.float32), np.arange(7, dtype=np.int32)):
        assert np.array_equal(suffix_tree._unpacked(suffix_tree._packed(numbers), numbers.dtype.type), numbers)


def test_scores_of_repeated_ids_null_ids_and_texts_all_held_out(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (2, None)], "doc_id bigint, text string")
    rows = suffix_tree.score_texts(docs, F.lit(False)).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known) for r in rows) == Counter([(1, 3, 3), (1, 3, 3), (None, 2, 2), (2, 1, 1)])
    rows = suffix_tree.score_texts(docs, F.lit(True)).collect()
    assert {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)} and all(math.isfinite(r.score) for r in rows)


def test_license_notices_and_their_differences(spark):
    texts = ["Some text. Licensed under the Apache License, Version 2.0. More text.",
             "Released under the MIT Licence.", "He lost his driving license last year and took the bus.", None, "",
             "This work is licensed under the GNU General Public License, version 2."]
    rows = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert {i: r.license for i, r in rows.items()} == {1: "Apache-2.0", 2: "MIT", 6: "GPL-2.0"}
    assert texts[0][rows[1].start:rows[1].end] == "Licensed under the Apache License, Version 2.0"
    assert rows[1].differences == [] and rows[2].differences == ["license -> licence"]


def test_wrapped_and_neighbouring_license_notices_are_all_found(spark):
    mit, bsd = licenses.TEMPLATES[3][1], licenses.TEMPLATES[6][1]
    wrapped = ["\n".join(mark + line for line in textwrap.wrap(notice, 72)) for notice in (mit, bsd) for mark in ("", " * ", "# ")]
    both = "Licensed under the Apache License, Version 2.0. Released under the MIT License."
    rows = licenses.find_licenses(documents(spark, [*wrapped, both, f"{wrapped[1]}\n\n{wrapped[4]}"])).collect()
    found = {i: [r.license for r in rows if r.doc_id == i] for i in range(1, 9)}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: ["MIT"], 4: ["BSD"], 5: ["BSD"], 6: ["BSD"], 7: ["Apache-2.0", "MIT"], 8: ["MIT", "BSD"]}
    assert all(r.likeness == 1 for r in rows)


def test_a_telling_word_decides_the_license(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {"Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0", "Licensed under the Apache License, Version 1.1.": "Apache-1.1",
             "// SPDX-License-Identifier: MIT": "MIT", "This project is MIT licensed.": "MIT",
             gnu.format("program", "General", 3): "GPL-3.0", gnu.format("program", "General", 2): "GPL-2.0",
             gnu.format("library", "Lesser General", "2.1"): "LGPL-2.1", gnu.format("program", "Affero General", 3): "AGPL-3.0",
             "Licensed under the Apache License, Version 3.7.": None, "This project is XYZ licensed.": None}
    found = {r.doc_id: r.license for r in licenses.find_licenses(documents(spark, list(texts))).collect()}
    assert [found.get(i) for i in range(1, len(texts) + 1)] == list(texts.values())


def test_licenses_in_repeated_and_very_long_texts(spark):
    notice = "Released under the MIT License."
    texts = ["word " * 200_000 + notice, notice, notice]
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license, r.start) for r in rows) == [(1, "MIT", 1_000_000), (2, "MIT", 0), (3, "MIT", 0)]


def test_near_duplicates_are_dropped_by_row(spark, tmp_path):
    rng = random.Random(10)
    one, two, three, four = sentences(rng, 4, [f"w{i}" for i in range(300)], 30, 40)
    rows = [(1, one), (1, one), (2, two), (None, two), (None, two), (3, three), (4, three), (4, four), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as row_key", "'x' as _file", "2 as doc")
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    for docs in (stored, stored.persist()):
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert kept.columns == docs.columns
        assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, one), (2, two), (3, three), (4, four), (None, None), (None, None)])


def test_empty_tables_give_empty_results(spark):
    docs, vectors = documents(spark, ["x"]).limit(0), spark.createDataFrame([], VECTORS)
    for result in (jaccard.near_duplicates(docs), packing.pack_documents(docs, tokenizer("word_bpe_49k.json")),
                   pii.replace_personal_data(docs, "key"), licenses.find_licenses(docs),
                   suffix_tree.score_texts(docs, F.lit(False)), segmentation.encode_sampled(docs, tokenizer("piece_bpe_32k.model")),
                   pivots.near_duplicate_vectors(vectors), bitslices.top_matches(vectors, vectors)):
        assert result.count() == 0


def test_conversation_trie_of_small_conversations(spark):
    rows = [(1, 0, "user", "a b c"), (1, 1, "bot", "d"), (2, 0, "user", "a b c"), (2, 1, "bot", "e f"), (3, 0, "user", "a b c"),
            (4, None, None, None), (5, 0, "user", "a b c"), (5, 1, "bot", "d"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").selectExpr("*", "1 as path", "2 as code")
    members = spark.createDataFrame([(6,), (1,)], "conv_id bigint")
    found = prefix_trie.conversation_trie(turns, members).collect()
    sha = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert {tuple(r) for r in found} == {
        (1, 0, None, 6, 2, 3, 10, sha("6")), (1, 1, 1, 4, 2, 2, 10, sha("3")), (1, 2, 1, 2, 0, 1, 1, sha("1,5")),
        (2, 2, 1, 1, 0, 1, 0, sha("2")), (4, 1, 1, 1, 0, 1, 0, sha("4"))}
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0


def test_conversation_trie_of_long_and_repeated_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 300)
    long = [(c, t, "user", f"turn {t if t < 700 else c}") for c in (1, 2) for t in range(701)]
    copies = [(c, 0, "user", "hello") for c in range(10, 2500)]
    found = prefix_trie.conversation_trie(spark.createDataFrame(long + copies, "conv_id bigint, turn int, role string, text string"))
    nodes = {(r.conv_id, r.depth): r for r in found.collect()}
    assert len(nodes) == 1 + 700 + 2 + 1 and nodes[1, 0].n_convs == 2492 and nodes[1, 0].n_leaves == 3
    assert nodes[1, 0].saved_tokens == 2 * 700 + 2489 and nodes[2, 701].parent_conv_id == 1
    assert nodes[10, 1].ends_sha256 == hashlib.sha256(",".join(map(str, range(10, 2500))).encode()).hexdigest()


def test_source_targets_stop_at_three_times_a_source(spark):
    sizes = {"0a": 10, "0b": 100, "0c": 100, "0d": 300, "1": 40}
    sources = spark.createDataFrame(list(sizes.items()), "source_key string, source_size bigint")
    got = {r.source_key: r.target for r in mixing.source_targets(sources, (5, 2, 1), 3).collect()}
    weights, want, full = dict(zip(sizes, (5, 2, 1, 5, 2))), {}, set()
    while True:  # share, stop at the limits, share the excess again
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else left * weights[s] / sum(w for o, w in weights.items() if o not in full) for s in sizes}
        over = {s for s in sizes if want[s] > 3 * sizes[s] + 1e-9}
        if not over:
            break
        full |= over
    assert got == pytest.approx(want)


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.paretovariate(1.1) * 5), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(2000)]
    rows += [(9000 + i, "same words here", "b") for i in range(1000)] + [(1, None, "a"), (1, "", "d"), (None, "x y", "c"), (2, rows[2][1], rows[2][2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 as size", "2 as draw", "3 as cell")
    found = mixing.mix_documents(docs)
    got = found.collect()
    assert sorted(((r.doc_id is None, r.doc_id, r.size) for r in got), key=str) == sorted(
        ((i is None, i, len((t or "").split())) for i, t, _ in rows), key=str)
    assert all(0 <= r.taken <= 3 * r.size and r.taken == r.size * r.copies for r in got)
    for source in {(r.source_size, r.target) for r in got}:
        assert sum(r.taken for r in got if (r.source_size, r.target) == source) == pytest.approx(source[1], rel=0.01, abs=5)
    again = mixing.mix_documents(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_hard_negatives_among_clusters_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "SHARD_ROWS", 400)
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(12, 8))
    rows = [(i, (centers[i % 12] + rng.normal(scale=0.03, size=8)).tolist(), int(i % 3)) for i in range(1000)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(60)]  # ties
    odd = [(3000, None, 1), (3001, [math.nan] * 8, 1), (3002, [None] * 8, 1), (3003, [], 1), (3004, rows[0][1], None), (None, rows[0][1], 1)]
    vectors = spark.createDataFrame(rows + odd, VECTORS).selectExpr("*", "1 as part", "2 as block", "3 as v")
    got = {tuple(r) for r in cover_tree.hard_negatives(vectors, F.col("vec_id") % 100 == 0).collect()}
    whole = {i: (np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows}
    want = set()
    for anchor in (i for i in whole if i % 100 == 0):
        ranked = sorted((-int(whole[anchor][0] @ v), i, label == whole[anchor][1]) for i, (v, label) in whole.items() if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2]][:5]:
            inside = [(-n, i) for n, i, same in ranked if not same and 50 * -s <= 100 * -n <= 95 * -s][:3]
            want |= {(anchor, positive, rank, i, -s, n) for rank, (n, i) in enumerate(inside, 1)}
    assert got == want and len(want) > 50
    assert cover_tree.hard_negatives(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_words_in_use_are_computed_once_however_many_pass():
    from tallyframe.llm.text import WordMemo

    asked = []
    memo = WordMemo(lambda word: asked.append(word) or len(word), limit=10)
    for i in range(100):
        assert memo["often"] == 5 and memo[f"once {i}"] == len(f"once {i}")
        assert len(memo) + len(memo.older) <= 10
    assert asked.count("often") == 1


def test_words_of_latin_letters_get_the_ids_of_the_whole_tokenizer():
    from tallyframe.llm.packing import WordTokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    text = "Été ŒUVRE İstanbul straße, naïve Ǆ ŉa ªº Σας don't plain"
    whole = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == whole


def test_a_block_search_holds_few_bytes_per_shingle():
    import tracemalloc

    from tallyframe.llm.jaccard import link_block

    sets = [np.unique(np.random.default_rng(i // 2).integers(0, 2**63, 500, np.uint64)) for i in range(1000)]
    ids, every = np.arange(1000), np.ones(1000, bool)
    tracemalloc.start()
    links = link_block(ids, ids.copy(), every, every, sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [(i, i + 1) for i in range(0, 1000, 2)]
    assert peak < 40 * sum(map(len, sets))
