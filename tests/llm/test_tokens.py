import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlab.llm.encoding import TextEncoder
from cohortlab.llm.packing import pack_documents, plan_windows
from cohortlab.llm.token_counts import count_tokens
from cohortlab.llm.token_files import FrameReader, read_token_files, write_token_files

# Texts made up for these tests: white space beside blanks, other scripts, special strings.
ODD_TEXTS = [
    None, "", " ", "a", "a  b", " a b ", "x <|endoftext|> y", "a<|endoftext|>b c", "\n\n a", "a\n b\nc d", "é ü 　 z",
    "don't I'll 123 4a", "a\x1cb \x1c c", "▁a b ▁", "<s> x </s>", "日本語 テキスト です", "🙂 ok 🙂🙂", "tab\there and there", "word " * 3000,
]
SCHEMA = "doc_id long, text string, path string, length long"


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def documents(spark, texts=ODD_TEXTS):
    """The texts with clashing extra columns, one row repeated and one without an id."""
    rows = [(10 + i, t, "extra", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None)] if rows else [], SCHEMA)


def expected_ids(folder, docs):
    model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return [(r.doc_id, [*model.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect()]


def digest(ids):
    return crc32(np.array(ids, dtype="<u4").tobytes())


def test_word_encoding_equals_the_library(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    draw = random.Random(3)
    parts = ["the", "Über", "l'été", "it's", "  ", "\n", " \n", "12", "a.b,", "…", "<x>", "　", "é\u0301", "नमस्ते"]
    texts = ["".join(draw.choice(parts) + draw.choice([" ", " ", ""]) for _ in range(draw.randrange(30))) for _ in range(400)]
    ids, offsets = TextEncoder(path).encode(pa.array(texts))
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want


def test_token_counts_equal_the_library(spark, folder):
    docs = documents(spark)
    model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    want = [(r.doc_id, len((r.text or "").encode()), n := len(model.encode(r.text or "")), n > 100) for r in docs.collect()]
    assert sorted(map(tuple, count_tokens(docs, limit=100).collect()), key=repr) == sorted(want, key=repr)
    assert count_tokens(documents(spark, [])).where("doc_id is not null").count() == 0


def test_packing_places_every_token_once(spark, folder):
    docs = documents(spark)
    rows = pack_documents(docs, window=64).collect()
    want = sorted(expected_ids(folder, docs), key=lambda x: (x[0] or 0, len(x[1])))
    pieces = {}
    for r in rows:
        pieces.setdefault((r.doc_id, r.start, r.length, r.ids_crc32), []).append(r)
    cut = [(i, s, len(p := ids[s : s + 64]), digest(p)) for i, ids in want for s in range(0, len(ids), 64)]
    assert sorted(cut, key=repr) == sorted((k for k, v in pieces.items() for _ in v), key=repr)
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in windows.values():
        ends = [0]
        for offset, length in sorted(spans):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert sorted(windows) == list(range(len(windows)))


def test_window_plan_wastes_little():
    draw = np.random.default_rng(5)
    histogram = np.bincount(draw.integers(1, 1024, 20_000), minlength=1025)
    histogram[1024] = 100
    slots = plan_windows(histogram)
    tokens = (histogram * np.arange(1025)).sum()
    assert tokens / ((slots.window.max() + 1) * 1024) > 0.97
    assert len(plan_windows(np.zeros(1025, dtype=int)).length) == 0


def test_token_files_round_trip(spark, folder):
    docs = documents(spark)
    manifest = write_token_files(docs)
    want = sorted(expected_ids(folder, docs), key=lambda x: -1 if x[0] is None else x[0])
    starts = np.cumsum([0, *(len(ids) for _, ids in want)]).tolist()
    got = read_token_files(manifest).collect()
    assert sorted(((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got), key=lambda r: r[1]) == [
        (i, s, len(ids), digest(ids)) for (i, ids), s in zip(want, starts)
    ]


def test_reader_decompresses_single_documents_and_finds_damage(spark, folder, tmp_path):
    docs = documents(spark).where("doc_id is not null").coalesce(1)
    (row,) = write_token_files(docs.where("doc_id in (13, 21)"), folder=str(tmp_path / "ids")).collect()
    with pafs.LocalFileSystem().open_input_file(row.path) as source:
        reader = FrameReader(source)
        ((doc_id, raw),) = reader.documents({21})
        assert (doc_id, np.frombuffer(raw, "<u4").tolist()) == (21, dict(expected_ids(folder, docs))[21])
    damaged = bytearray(open(row.path, "rb").read())
    damaged[reader.frames[0].packed - 1] ^= 1
    (tmp_path / "damaged").write_bytes(damaged)
    with open(tmp_path / "damaged", "rb") as source, pytest.raises(Exception):
        list(FrameReader(source).documents({13}))


def test_empty_tables(spark, folder):
    docs = documents(spark, []).where("doc_id > 0")
    assert pack_documents(docs).count() == 0
    assert read_token_files(write_token_files(docs)).count() == 0
