"""Each text operator against a plain version, over odd rows and empty tables."""

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from cinerank.llm import (byte_bpe, chat, decontaminate, id_coder, importance, language, licenses,
                          quality_rules, simhash, token_files, warc)
from cinerank.llm.components import connected_components
from tests.llm.odd_rows import ODD_TEXTS, odd_documents


@pytest.fixture(scope="module")
def byte_spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def bag(rows):
    return Counter(tuple(row) for row in rows)


# -- byte-level BPE ------------------------------------------------------------

def test_bpe_equals_the_tokenizers_library(byte_spec):
    bpe, library = byte_bpe.ByteBpe(byte_spec), Tokenizer.from_str(byte_spec)
    pieces = [" ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "'s", "'", "'re", "a", "the", "é", "日本",
              "🙂", "́", "12", "²", "!?", ",", "<|endoftext|>", "<|", "x" * 70, "ab" * 60, "\0", "\r\n", "'S"]
    chosen = random.Random(3)
    for _ in range(3000):
        text = "".join(chosen.choices(pieces, k=chosen.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert array("I", bpe.encode(text)).tolist() == ids, repr(text)
        assert bpe.decode(bpe.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_bpe_keeps_every_row(spark, byte_spec):
    docs = odd_documents(spark)
    tokens = byte_bpe.encode_texts(docs, byte_spec, decode=True)
    assert bag(tokens.select("doc_id", "decoded").collect()) == Counter((i, t or "") for i, t in ODD_TEXTS)
    again = byte_bpe.decode_ids(tokens, byte_spec)
    assert bag(again.collect()) == Counter((i, t or "") for i, t in ODD_TEXTS)
    assert byte_bpe.encode_texts(docs.where("false"), byte_spec).count() == 0


# -- SimHash -------------------------------------------------------------------

def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for _, text in ODD_TEXTS:
        assert simhash.fingerprint(text or "") == plain_fingerprint(text)


def test_anchors_meet_for_every_close_pair():
    chosen = random.Random(5)
    first = np.array([chosen.getrandbits(64) for _ in range(400)], np.uint64)
    changes = [sum(1 << b for b in chosen.sample(range(64), k % 5)) for k in range(400)]
    second = first ^ np.array(changes, np.uint64)
    homes, reached = simhash.home_anchors(first), simhash.reached_anchors(second)
    assert all(set(home) & set(near) for home, near in zip(homes.tolist(), reached.tolist()))


def test_linked_fingerprints_equal_brute_force(spark, monkeypatch):
    """A crowded cluster, whose anchors are split into parts, and scattered values."""
    monkeypatch.setattr(simhash, "HELD_FINGERPRINTS", 16)
    chosen = random.Random(7)
    center = chosen.getrandbits(64)
    values = {center ^ sum(1 << b for b in chosen.sample(range(64), chosen.randint(0, 7))) for _ in range(300)}
    values |= {chosen.getrandbits(64) for _ in range(200)} | {0, 1, 2 ** 64 - 1}
    signed = [v - (v >> 63 << 64) for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    root = {v: v for v in signed}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in signed:
        for b in signed:
            if ((a ^ b) & 2 ** 64 - 1).bit_count() <= 4:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    assert {v: found.get(v, v) for v in signed} == {v: top(v) for v in signed}


def test_near_duplicates_with_odd_rows(spark):
    rows = simhash.near_duplicates(odd_documents(spark)).collect()
    groups = {(r["doc_id"], r["component_id"]) for r in rows}
    assert len(rows) == len(ODD_TEXTS)
    assert {(1, 1), (5, 1), (2, 2), (3, 2), (4, 2), (None, 2)} <= groups  # texts without words are alike
    assert simhash.near_duplicates(odd_documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (None, 3)], "a bigint, b bigint")
    assert bag(connected_components(links).collect()) == Counter((i, 0) for i in range(1, 61))


# -- language ------------------------------------------------------------------

def test_languages_of_held_out_texts(spark):
    vocabulary = {"en": "the house and river with from this that", "de": "das haus und der fluss mit von dieser"}
    chosen = random.Random(1)
    rows = [(i, " ".join(chosen.choices(vocabulary[lang].split(), k=20)), lang)
            for i in range(120) for lang in vocabulary]
    learned = spark.createDataFrame([*rows, (None, None, "en"), (1, "", "de"), (2, "x", None)],
                                    "doc_id bigint, text string, lang string")
    model = language.fit_languages(learned)
    asked = odd_documents(spark, [(1, "This river and that house"), (2, "Dieser Fluss und das Haus"), (3, None),
                                  (4, "12 !?"), (5, "½ ² Ⅷ"), (None, "the the")])
    found = {r["doc_id"]: r for r in language.predict_languages(asked, model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, 5, None)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    untaught = language.fit_languages(learned.where("false"))
    assert {r["lang_pred"] for r in language.predict_languages(asked, untaught).collect()} == {"und"}


# -- decontamination -----------------------------------------------------------

def test_copies_and_paraphrases_of_a_benchmark_are_found(spark):
    chosen = random.Random(2)
    words = ["".join(chosen.choices("abcdefghij", k=5)) for _ in range(2000)]
    items = [(i, " ".join(chosen.choices(words, k=40)) + ".") for i in range(20)]
    filler = lambda n: " ".join(chosen.choices(words, k=n))
    paraphrase = " ".join(w for i, w in enumerate(items[4][1].split()) if i % 5)
    docs = [(1, f"{filler(130)} {items[3][1]} {filler(90)}"), (2, f"{filler(50)} {paraphrase}"), (3, filler(300)),
            (4, None), (5, ""), (None, items[6][1]), (7, items[7][1]), (7, items[7][1])]
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (None, "a b")], "item_id bigint, text string")
    found = decontaminate.find_leaks(odd_documents(spark, docs), benchmark)
    assert bag(found.select("doc_id", "item_id").collect()) == Counter([(1, 3), (2, 4), (None, 6), (7, 7), (7, 7)])
    assert decontaminate.find_leaks(odd_documents(spark), benchmark.where("false")).count() == 0


def test_edited_copies_in_a_third_of_all_texts_are_found(spark):
    """Texts made up for the test: a third repeat an item with one word changed."""
    chosen = random.Random(5)
    words = ["".join(chosen.choices("abcdefghij", k=5)) for _ in range(2000)]
    item = chosen.sample(words, 12)
    copy = " ".join([*item[:5], "changed", *item[6:]])
    filler = lambda n: " ".join(chosen.choices(words, k=n))
    docs = [(i, filler(60) if i % 3 else f"{filler(60)} {copy} {filler(60)}") for i in range(300)]
    others = [(i, filler(30)) for i in range(1, 40)]
    benchmark = spark.createDataFrame([(0, " ".join(item)), *others], "item_id bigint, text string")
    found = decontaminate.find_leaks(odd_documents(spark, docs), benchmark)
    assert bag(found.select("doc_id", "item_id").collect()) == Counter((i, 0) for i in range(0, 300, 3))


def test_every_item_of_a_large_benchmark_is_found(spark):
    """Items made up for the test, of words that no other item has, stand whole between others."""
    chosen = random.Random(8)
    items = [(i, " ".join(f"w{i}x{j}" for j in range(chosen.choice((6, 8, 40))))) for i in range(2000)]
    docs = [(i, " ".join(text for _, text in items[i:i + 10])) for i in range(0, 2000, 10)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_leaks(odd_documents(spark, docs), benchmark)
    assert bag(found.select("doc_id", "item_id").collect()) == Counter((i // 10 * 10, i) for i, _ in items)


def test_leaks_equal_those_of_a_search_of_every_place(spark):
    """Texts made up for the test: items with words left out, replaced or moved, among others of the same words."""
    chosen = random.Random(11)
    words = ["".join(chosen.choices("abcdefghij", k=4)) for _ in range(300)]
    items = [(i, f"{' '.join(chosen.choices(words, k=20))}. {' '.join(chosen.choices(words, k=6))}.") for i in range(30)]

    def edited(text):
        share = chosen.choice((0, 0.1, 0.3, 0.5, 0.7))
        return " ".join(chosen.choice(words) if chosen.random() < share else w for w in text.split()
                        if chosen.random() > share / 3)

    docs = [(i, " ".join([*chosen.choices(words, k=9), edited(items[i % 30][1]), *chosen.choices(words, k=9)]))
            for i in range(240)]
    found = decontaminate.find_leaks(odd_documents(spark, docs),
                                     spark.createDataFrame(items, "item_id bigint, text string"))
    passages = decontaminate.cut_passages(items)
    # These texts fit into one window, so each is compared whole with every passage.
    expected = {(doc, p.item) for doc, text in docs for p in passages
                if decontaminate.confirmed(p, decontaminate.WORDS.findall(text))}
    assert 60 < len(expected) < 240
    assert bag(found.select("doc_id", "item_id").collect()) == Counter(expected)


def test_repeated_items_share_dimensions():
    table = np.random.default_rng(1).random((5, 40))
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    basis = decontaminate.latent_basis(np.concatenate([table] * 3))
    assert basis.shape == (40, 5) and np.allclose(table @ basis @ basis.T, table)


def test_common_subsequence_equals_the_table_method():
    chosen = random.Random(4)
    for _ in range(200):
        a, b = (chosen.choices("abcd", k=chosen.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontaminate.common_subsequence(tuple(a), b) == table[-1][-1]


# -- WARC ----------------------------------------------------------------------

def test_archives_hold_every_page(spark, tmp_path):
    long, short = "é" * 600, "small"
    rows = [(1, "http://a/1", long), (2, "http://a/ 2\n", long), (3, None, long), (4, "u", short), (5, "u", short),
            (6, "u", None), (7, "u", "x\r\n\r\nWARC/1.1\r\n" * 100), (None, "u", "lost"), (3, None, long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as digest")
    manifest = warc.write_archives(pages, str(tmp_path), file_bytes=400)
    assert manifest.count() > 1 and {f.name for f in tmp_path.iterdir() if ".crc" not in f.name} == {
        r["file"] for r in manifest.collect()}

    def expected(page_id, html):
        payload = (html or "").encode()
        revisit = html == long and page_id != 3
        return (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                3 if revisit else None)

    assert bag(warc.read_archives(manifest, str(tmp_path)).collect()) == Counter(expected(i, h) for i, _, h in rows)
    empty = warc.write_archives(pages.where("false"), str(tmp_path / "none"))
    assert warc.read_archives(empty, str(tmp_path / "none")).count() == 0


# -- licences ------------------------------------------------------------------

def test_license_places(spark):
    rows = [(1, "Released under the MIT License. under THE mit-license"), (2, "Apache License, Version 2.0; CC BY-NC 4.0"),
            (3, "mit license under the"), (4, None), (5, ""), (None, "All rights reserved."), (6, "mit " * 3000)]
    found = {r["doc_id"]: tuple(r)[1:] for r in licenses.scan_licenses(odd_documents(spark, rows)).collect()}
    assert found[1][:6] == (9, 2, 1, 5, "mit", "mit") and found[1][6] == 1.0
    assert found[2][:6] == (10, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert found[3] == (4, 0, None, None, "", "", 0.0) and found[4] == found[5] == (0, 0, None, None, "", "", 0.0)
    assert found[None][5:] == ("all-rights-reserved", 1.0) and found[6][:2] == (3000, 0)
    assert licenses.scan_licenses(odd_documents(spark, [])).count() == 0


def test_notices_of_source_files_are_labelled(spark):
    gpl = ("it under the terms of the GNU General Public License as published by\n# the Free Software Foundation;"
           " either version {} of the License, or")
    rows = [(1, gpl.format(3)), (2, gpl.format(2)),
            (3, "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and"
                " associated documentation files (the \"Software\"), to deal"),
            (4, "GNU General Public License as published by the Free Software Foundation; either version 3"),
            (5, "Permission to publish was granted free of charge by the foundation, version 3 of the software")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(odd_documents(spark, rows)).collect()}
    assert [found[i]["labels"] for i in range(1, 6)] == ["gpl-3", "gpl-2", "mit", "gpl-3", ""]
    assert {r["n_base"] for r in found.values()} == {0} and {r["base_labels"] for r in found.values()} == {""}


def test_similar_licences_are_told_apart(spark):
    """Openings of licences that share most of their words with another one."""
    granted = "Permission is hereby granted, free of charge, to any person "
    rows = [(1, granted + "or organization\nobtaining a copy of the software and accompanying documentation covered by"
                " this license (the \"Software\") to use, reproduce, display, distribute"),
            (2, granted + "obtaining\na copy of the Font Software, to use, study, copy, merge, embed, modify,"
                "\nredistribute, and sell modified and unmodified copies of the Font Software"),
            (3, granted + "obtaining a copy of the Unicode data files and any associated documentation"),
            (4, granted + "obtaining a copy of data files and any associated documentation (the \"Data Files\")"),
            (5, "The contents of this file are subject to the Mozilla Public License Version 1.1"),
            (6, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
            (7, "Mozilla Public License Version 2.0")]
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(odd_documents(spark, rows)).collect()}
    assert [found[i] for i in range(1, 8)] == ["boost", "ofl", "unicode", "unicode", "mpl-1.1", "mpl-2", "mpl-2"]


# -- chat ----------------------------------------------------------------------

def test_turns_read_back_identically():
    pieces = ["<|end|>\n", "<|turn|>user\n", "</s>", "[INST]", "<\\|end|>", "<\\\\/s>", "\\", "<", "ok", "\n", "[/INST]"]
    chosen = random.Random(6)
    for _ in range(2000):
        role, text = ("".join(chosen.choices(pieces, k=chosen.randint(0, 5))) for _ in range(2))
        formatted, start, end = chat.render(role, text)
        assert chat.parse(formatted) == [(role, text)] and chat.unescape(formatted[start:end]) == text
        assert not chat.CONTROL.search(formatted[start:end])


def test_conversations_of_odd_turns(spark):
    """Turns made up for the test, markup and nulls among them."""
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>"), (1, 2, "assistant", "b"), (2, None, None, None),
            (None, 0, "assistant", "x"), (3, 1, "user", "twice"), (3, 1, "user", "twice")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in chat.chat_roundtrip(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1][1:5] == (3, digest("user\nhi\nassistant\n</s>\nassistant\nb\n"), 5, digest("</s>b"))
    assert found[2][1:5] == (1, digest("\n\n"), 0, digest("")) and found[None]["loss_chars"] == 1
    assert found[3]["turns_sha256"] == digest("user\ntwice\n" * 2)
    assert chat.chat_roundtrip(turns.where("false")).count() == 0


# -- token files -----------------------------------------------------------------

def test_id_coder_round_trips():
    chosen = np.random.default_rng(0)
    for n in (0, 1, 300, id_coder.BLOCK_IDS + 1, 2 * id_coder.BLOCK_IDS):
        for ids in (chosen.integers(0, 1 << 16, n), chosen.integers(0, 9, n), np.full(n, 65535)):
            ids = ids.astype(np.uint16)
            assert (_through_coder(ids)[0] == ids).all()


def _through_coder(ids):
    """Ids after coding and decoding, and the bytes in between."""
    known = id_coder.Statistics.of(ids)
    coded = id_coder.encode_blocks(ids, known)
    read = id_coder.Statistics.from_bytes(known.to_bytes())
    return id_coder.decode_blocks(coded, len(ids), read), sum(map(len, coded)) + len(known.to_bytes())


def test_coded_ids_are_smaller_than_their_entropy():
    """Ids of uneven frequency with fixed phrases among them, each now and then broken off."""
    chosen = np.random.default_rng(3)
    phrases = [chosen.zipf(1.3, 40) % 3000 for _ in range(40)]
    parts = [np.concatenate([phrases[i][:cut], chosen.zipf(1.3, 30) % 3000])
             for i, cut in zip(chosen.integers(0, 40, 9000), chosen.integers(1, 41, 9000))]
    ids = np.concatenate(parts).astype(np.uint16)
    back, size = _through_coder(ids)
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    assert (back == ids).all() and size * 8 < -(shares * np.log2(shares)).sum() * len(ids)


def test_token_files_hold_every_document(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    library = Tokenizer.from_str(spec)
    manifest = token_files.write_token_files(odd_documents(spark), str(tmp_path), spec)
    found = token_files.read_token_files(manifest, str(tmp_path)).orderBy("start").collect()
    ordered = sorted(ODD_TEXTS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(found, ordered, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    none = token_files.write_token_files(odd_documents(spark, []), str(tmp_path / "none"), spec)
    assert token_files.read_token_files(none, str(tmp_path / "none")).count() == 0


def test_words_are_encoded_once_whatever_their_case_and_punctuation():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    library, words = Tokenizer.from_str(spec), token_files.WordIds(spec)
    words.encode(pa.array(["River, river. RIVER river"]))
    assert set(words) == {"river", ",", "."}
    # Made-up texts with special tokens, contractions, and characters that combine or change length in lower case.
    texts = ["", " ", "A.b,c..d ,x", "It's. DON'T, 'Re.", "<|ENDOFTEXT|> Ab.", "<|endoftext|>. Ab,c", "a.\u0301b,\u0338 \u0130I.",
             "a\x1cb.\x85c\xa0D,e", "\u212a. ab1.2,c3", "x" * 500 + "."]
    ids, counts = words.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        library.encode(text, add_special_tokens=False).ids for text in texts]


# -- quality -------------------------------------------------------------------

def test_rule_measurements(spark):
    lines = "a b c a b c a b c\nsame line\nsame line\n \n#tag $5 hey!! "
    rows = {r["doc_id"]: r for r in quality_rules.ledger(
        odd_documents(spark, [*ODD_TEXTS, (20, lines), (21, "a b c x a b c")])).collect()}
    assert [rows[20][c] for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                                  "n_exclaimed")] == [16, 36, 2, 4, 1, 9, 1]
    assert rows[21]["n_repeat_words"] == 6 and rows[7]["n_repeat_words"] == 30_000
    assert rows[2]["n_words"] == rows[3]["n_words"] == rows[4]["n_words"] == 0 and rows[2]["failures"] & 1


def test_ablations_count_what_a_rule_alone_rejects(spark):
    few, repeated = 1, 2
    rows = spark.createDataFrame([(0,), (few,), (few,), (few | repeated,), (few | 4,)], "failures bigint")
    assert bag(quality_rules.ablations(rows, "base").collect()) == Counter(
        [("too_few_words", 4, 3), ("repeated_words", 1, 0)])
    assert bag(quality_rules.ablations(rows.where("false"), "base").collect()) == Counter(
        [("too_few_words", 0, 0), ("repeated_words", 0, 0)])


def test_importance_sample_leaves_bad_texts_out(spark):
    chosen = random.Random(8)
    words = "river house stone field cloud table paper light".split()
    texts = [(i, " ".join(chosen.choices(words, k=60)) + (" rotten vile" * 3 if i % 4 == 0 else ""))
             for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)] + [(None, 1, 0), (5000, None, 0)],
                                   "doc_id bigint, quality int, toxic int")
    docs = odd_documents(spark, [*texts, (1000, None), (1001, ""), (None, "river")])
    model = importance.fit_quality(docs, labels)
    kept = {r["doc_id"]: r["kept"] for r in importance.resample(docs, model).collect()}
    assert kept == {i: i is None or i >= 1000 or i % 4 > 0 for i in kept} and len(kept) == 403
    assert importance.resample(docs, model, k=10).where("kept").count() == 10
    assert importance.resample(docs.where("false"), model).count() == 0
    unlabelled = importance.fit_quality(docs, labels.where("false"))
    assert importance.resample(docs, unlabelled).where("not kept").count() == 0


def test_toxic_texts_are_left_out_of_the_sample(spark):
    """A fifth of the labels is kept from the model and used to judge its sample."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = "pmod(xxhash64(doc_id, 1), 5) = 0"
    kept = importance.resample(docs, importance.fit_quality(docs, labels.where(f"not {held_out}"))).where("kept")
    judged = labels.where(f"{held_out} and quality = 1").join(kept, "doc_id", "left").groupBy("toxic").agg(
        {"*": "count", "kept": "count"}).collect()
    share = {r["toxic"]: r["count(kept)"] / r["count(1)"] for r in judged}
    assert share[0] >= 0.95 and share[1] <= 0.15


def test_kth_largest(spark):
    values = [1.5, 1.5, -3.0, 7.25, 7.25, 7.25, 0.1]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert [importance.kth_largest(rows, "x", k) for k in range(1, 8)] == sorted(values, reverse=True)
