"""Tokenizer jobs against the tokenizers library, a plain greedy match and exact round trips."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadsift.llm.bpe import WordBpe, decode_ids, encode_and_decode, encode_texts, tokenizer_text
from roadsift.llm.common import read
from roadsift.llm.packing import cutting_patterns, pack
from roadsift.llm.token_counts import START, LongestMatch, count_tokens

# Odd texts made up for the test.
ODD = [None, "", " \n\t", "Don't STOP!!  it's 1234 o'clock", "ÉCOLE École Straße İstanbul ΣΑΣ ςσ",
       "<|endoftext|> in <|startoftext|>text<|endoftext|>", "😀👩‍👩‍👧 漢字かな 한글 العربية", "áé  nb sp\x1cz\x85y",
       "aaaaaaaaaaaaaaaaaaaaaaa" * 40, "x" * 5000 + " y", "\x00 ﻿ ​", "'s 'LL ''' ... ?!", "Ａ １２３ ½ ⅷ"]


def tokenizer(name: str) -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


@pytest.fixture(scope="module")
def texts(spark, sf_small) -> list[str | None]:
    return [*ODD, *(r.text for r in read(spark, sf_small, "documents").select("text").collect())]


def test_encoding_and_decoding_match_the_library(spark, texts):
    judge, definition = tokenizer("word_bpe_49k.json"), tokenizer_text("word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, "old", "x") for i, t in enumerate(texts)],
                                 "id long, text string, token_ids string, c0 string")
    found = decode_ids(encode_texts(docs, definition), definition)
    assert found.columns == ["id", "text", "c0", "token_ids", "decoded"]
    for r in found.collect():
        ids = judge.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids, r.text[:80]
        assert r.decoded == judge.decode(ids, skip_special_tokens=False)
    assert sorted(encode_and_decode(docs, definition).collect()) == sorted(found.collect())
    assert encode_texts(docs.limit(0), definition).collect() == []


def test_any_letters_encode_as_in_the_library():
    """Strings made up of all parts of Unicode, over several small stores of words."""
    judge, model = tokenizer("word_bpe_49k.json"), WordBpe(tokenizer_text("word_bpe_49k.json"))
    chance = random.Random(5)
    blocks = [(32, 127), (160, 1500), (768, 880), (2304, 4352), (7600, 8500), (0xA640, 0xABFF),
              (0x10300, 0x11FFF), (0x1E000, 0x1F9FF)]
    strings = ["".join(chr(chance.randint(*chance.choice(blocks))) for _ in range(chance.randint(1, 12)))
               for _ in range(20_000)]
    for part in (strings[i:i + 2500] for i in range(0, len(strings), 2500)):
        ids, counts = model.encode(part)
        ends = np.cumsum(counts)
        for text, a, b in zip(part, ends - counts, ends, strict=True):
            assert ids[a:b].tolist() == judge.encode(text, add_special_tokens=False).ids, ascii(text)


def test_packing_places_every_id_once(spark, texts):
    judge = tokenizer("byte_bpe_50k.json")
    texts = [*texts, *texts[:40], " ".join(["word"] * 5000)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, size int, bucket string")
    ids = {i: [*judge.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, tokenizer_text("byte_bpe_50k.json")).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(piece) == r.length > 0 and crc32(piece.tobytes()) == r.ids_crc32
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for i, spans in pieces.items():
        assert gapless(spans) == len(ids[i])
    filled = [gapless(spans) for spans in sequences.values()]
    padding = sum(0 if n & (n - 1) == 0 else 1024 - n for n in filled)
    assert max(filled) <= 1024 and padding <= 0.02 * sum(filled)


def gapless(spans: list[tuple[int, int]]) -> int:
    """The end of spans that follow each other from 0 on."""
    end = 0
    for start, length in sorted(spans):
        assert start == end
        end += length
    return end


def test_packing_of_repeated_rows_null_ids_and_empty_tables(spark):
    definition = tokenizer_text("byte_bpe_50k.json")
    text = " ".join(["river"] * 700)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (1, "else")],
                                 "doc_id long, text string")
    rows = pack(docs, definition).collect()
    assert sum(r.length for r in rows) == 3 * 701 + 1 + 2
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack(docs.limit(0), definition).collect() == []


def test_cutting_patterns_cover_the_demand_with_few_sequences():
    rng = np.random.default_rng(5)
    demand = np.zeros(257, np.int64)
    for size in rng.integers(1, 257, 5000):
        demand[size] += 1
    made, total = np.zeros(257), 0.0
    for pattern, uses in cutting_patterns(demand):
        assert sum(s * n for s, n in pattern.items()) <= 256 and uses >= 0
        for size, n in pattern.items():
            made[size] += n * uses
        total += uses
    assert (made >= demand - 1e-6).all()
    # No two pieces above half a sequence can share one.
    assert total <= 1.01 * max((demand @ np.arange(257)) / 256, demand[129:].sum())


def greedy(vocabulary: set[str], word: str) -> int:
    rest, n = START + word, 0
    while rest:
        size = next((k for k in range(len(rest), 0, -1) if rest[:k] in vocabulary
                     and (rest[0] == START) == (n == 0)), 0)
        if not size:
            return 0
        rest, n = rest[size:], n + 1
    return n


def test_longest_matches_are_counted_as_by_a_plain_loop(spark):
    rng = random.Random(8)
    for _ in range(60):
        vocabulary = {"".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(12)}
        vocabulary |= {START + v for v in rng.sample(sorted(vocabulary), 4)} | {START}
        automaton = LongestMatch(sorted(vocabulary))
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randrange(1, 14)))
            assert automaton.count(word) == greedy(vocabulary, word), (word, vocabulary)
    docs = spark.createDataFrame([(1, "ab  abc zz", "x"), (2, None, "x"), (3, "", None)],
                                 "id int, text string, N_TOKENS string")
    found = count_tokens(docs, [START + "a", "b", "bc", "c"])
    assert [tuple(r) for r in found.orderBy("id").collect()] == [
        (1, "ab  abc zz", 3, 5, 1), (2, None, 0, 0, 0), (3, "", 0, 0, 0)]
    assert count_tokens(docs.limit(0), ["a"]).collect() == []
