import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferry.llm.jobs import packed_sequences
from ferry.llm.packing import FRAME_ROWS, Encoder, in_frames, pack

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return lambda text: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")


def test_ids_equal_the_tokenizer(encode, prose):
    own = Encoder(FOLDER, "byte_bpe_50k")
    odd = ["", " ", "  a  b\n\n c ", "x  y", "don't  stop\t\tnow ", "a <|endoftext|> b", "\x1c a\x85 b 漢 字"]
    for text in [*odd, prose(200), "Hello, world! 123 " * 9]:
        assert own(text) == encode(text)[:-1].tobytes()


@pytest.mark.parametrize("length", [64, 2048])
def test_every_id_lies_in_one_piece(spark, encode, prose, length, odd_docs):
    docs = [(i, prose(1 + i * 13 % 300)) for i in range(400)] + [(900, None), (901, ""), (5, "again")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    rows = pack(table, FOLDER, length=length).collect()
    expected = sorted((key, len(encode(text or ""))) for key, text in docs)
    assert sorted((r.doc_id, r.doc_tokens) for r in rows if r.start == 0) == expected
    texts = dict(docs[:-1])
    for r in rows:
        if r.doc_id != 5:
            ids = encode(texts[r.doc_id] or "")[r.start : r.start + r.length]
            assert (len(ids), ids.tobytes()) == (r.length, bytes(r.ids))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= length
    tokens = sum(r.length for r in rows)
    assert tokens == sum(n for _, n in expected)
    assert len(sequences) <= 1.1 * tokens / length + 1


def test_odd_rows(odd_docs):
    assert pack(odd_docs, FOLDER).where("start = 0").count() == odd_docs.count()
    assert pack(odd_docs.limit(0), FOLDER).count() == 0


def test_digests_follow_the_ids(spark, encode, prose, tmp_path):
    texts = {i: prose(20 + i) for i in range(5)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {r.doc_id: r.ids_crc32 for r in packed_sequences(spark, str(tmp_path), FOLDER).collect()}
    assert digests == {key: zlib.crc32(encode(text).tobytes()) for key, text in texts.items()}


def test_placed_pieces_are_handed_on_in_small_frames():
    made = []
    rows = (made.append(n) or ("1", n, 1, b"", 1, 0, n, 0, 1, 0) for n in range(2 * FRAME_ROWS + 1))
    frames = in_frames(rows)
    assert len(next(frames)) == FRAME_ROWS == len(made)
    assert [len(frame) for frame in frames] == [FRAME_ROWS, 1]
