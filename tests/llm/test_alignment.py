"""The alignment of two tokenizers against a plain version over whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cinerank.llm import alignment
from cinerank.llm.byte_bpe import byte_symbols
from tests.llm.odd_rows import ODD_TEXTS, odd_documents


@pytest.fixture(scope="module")
def files():
    def content(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()
    return content("byte_bpe_50k.tiktoken"), content("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain_groups():
    """Groups of ids of a text, from the tokenizer libraries and a set of common ends."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols = byte_symbols()

    def groups(text):
        if not text:
            return []
        a, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
        bytes_a = [bytes(symbols[c] for c in token) for token in a.tokens]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, pieces)]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            return []
        ends = [list(accumulate(map(len, side))) for side in (bytes_a, bytes_b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        found = [([], []) for _ in common]
        for side, ids in enumerate((a.ids, b)):
            for i, end in zip(ids, ends[side]):
                found[next(n for n, cut in enumerate(common) if end <= cut)][side].append(i)
        return found
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def digest(groups):
    return hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""


def test_groups_equal_those_of_whole_texts(files, plain_groups):
    pieces = [" ", "  ", "\n", "\t", "\u2003", "\u3000", "\x1c", "\x85", "'s", "'", "a", "the", "é", "日本", "🙂",
              "12", "²", "!?", "<|endoftext|>", "</s>", "<unk>", "x" * 70, "\0", "\r\n", "ﬁ", "unbelievable", "▁", "ß"]
    tokenizers, writer, chosen = alignment.load_tokenizers(*files), alignment.GroupText(1 << 16), random.Random(9)
    texts = ["".join(chosen.choices(pieces, k=chosen.randint(0, 14))) for _ in range(2000)]
    for text, parts in zip(texts, tokenizers.align(texts)):
        assert (writer.write(*parts) if len(parts[0]) else "") == written(plain_groups(text)), repr(text)


def test_cuts_equal_the_common_ends():
    chosen = random.Random(2)
    for share in (0.02, 0.3, 0.9):
        ends, last, start = ([], []), [], 0
        for _ in range(200):
            size = chosen.randint(1, 90)
            for side in ends:
                side.extend(start + i for i in range(1, size + 1) if i == size or chosen.random() < share)
            last.append(len(ends[0]) - 1)
            start += size
        found = alignment.shared_cuts(*map(np.array, ends), np.array(last))
        assert found.tolist() == [ends[0].index(x) for x in sorted(set(ends[0]) & set(ends[1]))]


def test_large_groups_list_each_pair_once():
    a, b = np.array([1, 2, 1, 5] * 30), np.array([7, 7, 8] * 20)
    pairs, times = alignment.linked_pairs(a, b, np.array([119, 1]), np.array([59, 1]))
    expected = Counter(x << 32 | y for x in a[:119].tolist() for y in b[:59].tolist())
    expected[5 << 32 | 8] += 1
    total = Counter()
    for pair, n in zip(pairs.tolist(), times.tolist()):
        total[pair] += n
    assert total == expected and len(pairs) == 7


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 10, 0])
def test_links_are_counted_over_all_texts(spark, files, plain_groups, frequent):
    texts = [(i, t) for i, t in ODD_TEXTS if i not in (7, 8)] + [(11, "the cat ▁ sat"), (12, "the the log 日本")]
    links, documents = [], Counter()
    for _, text in texts:
        links.append(Counter((a, b) for group in plain_groups(text) for a in group[0] for b in group[1]))
        documents.update(set(links[-1]))
    highest = defaultdict(int)
    for (a, _), count in documents.items():
        highest[a] = max(highest[a], count)
    expected = Counter()
    for (doc_id, text), found in zip(texts, links):
        groups = plain_groups(text)
        expected[doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), found.total(),
                 sum(n for pair, n in found.items() if documents[pair] == highest[pair[0]]),
                 sum(n * documents[pair] for pair, n in found.items()), digest(groups)] += 1
    docs = odd_documents(spark, texts).selectExpr("*", "1 as groups", "2 as pair", "3 as file")
    aligned = alignment.align_texts(docs, *files, frequent_pairs=frequent)
    assert Counter(map(tuple, aligned.collect())) == expected


def test_long_texts_and_empty_tables(spark, files):
    found = {r["doc_id"]: r for r in alignment.align_texts(odd_documents(spark), *files).collect()}
    assert found[7]["n_groups"] == 30_001 and found[8]["n_a"] > 1000 and found[2]["groups_sha256"] == ""
    assert alignment.align_texts(odd_documents(spark, []), *files).count() == 0
