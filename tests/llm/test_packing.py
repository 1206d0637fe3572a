"""Packing: ids equal the tokenizers library's, every id in one piece, no gaps, little padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitlog.llm.packing import load_tokenizer, pack_documents, pack_lengths, step_groups, token_ids
from hitlog.sources.tables import read_table

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _check(pieces, texts):
    """``texts`` by doc_id; all its ids must come back from the pieces."""
    own = Tokenizer.from_file(PATH)
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(docs) == set(texts)
    for i, parts in docs.items():
        parts.sort(key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == own.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        size = sum(p.length for p in parts)
        assert size == parts[0].sequence_length <= 1024 and size & (size - 1) == 0


def test_round_trip_of_documents(spark, tables_dir):
    df = read_table(spark, f"{tables_dir}/sf0.001", "documents")
    pieces = pack_documents(df, PATH).collect()
    _check(pieces, {r.doc_id: r.text for r in df.collect()})
    full = sum(p.length for p in pieces if p.sequence_length == 1024) / sum(p.length for p in pieces)
    assert full > 0.8


def test_odd_rows(spark, docs):
    texts = {1: None, 2: "", None: "a <|endoftext|> b", 4: "long  words \n\n" * 30_000, 5: "日本語 🎉   x\r\n\t", 2**60 + 1: "n"}
    df = docs(*texts.items()).withColumn("start", F.lit("clash"))
    _check(pack_documents(df, PATH).collect(), texts)
    assert pack_documents(df.where("false"), PATH).count() == 0
    assert pack_documents(docs((1, "a"), (1, "a")), PATH).count() == 2
    with pytest.raises(ValueError):
        pack_documents(df, PATH, window=1000)


def test_plan_uses_every_id_once():
    rng = random.Random(2)
    for n in (1, 2, 7, 900):
        lengths = [int(rng.paretovariate(0.7) * 40) % 9000 + 1 for _ in range(n)]
        seen = defaultdict(list)
        plan = pack_lengths(lengths, 1024)
        for size, pieces in plan:
            assert size == sum(p[2] for p in pieces)
            for doc, start, length in pieces:
                seen[doc].append((start, length))
        for doc, parts in seen.items():
            assert sum(l for _, l in parts) == lengths[doc]
            assert all(a + l == b for (a, l), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
        assert sum(len(p) for _, p in plan) < 2 * n + sum(lengths) / 1024 + 12


def test_steps_are_even():
    sizes = [1024] * 500 + [128] * 300
    groups = step_groups(sizes, 64 * 1024)
    held = defaultdict(int)
    for size, group in zip(sizes, groups):
        held[group] += size
    assert max(held.values()) - min(held.values()) <= 1024


def test_same_ids_as_the_tokenizers_library():
    ours, theirs = load_tokenizer(PATH), Tokenizer.from_file(PATH)
    rng = random.Random(3)
    for _ in range(400):
        text = "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2FFF), rng.randrange(9, 33), 0x1F600])) for _ in range(30))
        assert ours.encode(text, allowed_special="all") == theirs.encode(text, add_special_tokens=False).ids, repr(text)


def test_blanks_of_any_length():
    theirs = Tokenizer.from_file(PATH)
    for text in ("a" + " " * 150_000 + "b", "\n" * 120_001, "x" + "\t " * 80_000 + "\ny  z", " " * 100_000 + "c", "\n" * 100_002 + "<|endoftext|>" + " " * 100_001):
        assert token_ids(PATH, text).tolist() == theirs.encode(text, add_special_tokens=False).ids
    assert len(token_ids(PATH, " " * 3_000_000 + "c")) > 1
