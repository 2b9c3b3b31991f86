"""Round trips of archives, record files and byte-level tokens."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from scanlytics.llm import byte_tokens as B
from scanlytics.llm import token_records as R
from scanlytics.llm import web_archives as A
from scanlytics.llm.staging import stored

# Made up for the tests: odd texts with several white spaces, marks and scripts.
PIECES = ["a", "the", "'", "'re", "'ll", " ", "  ", "\n", "\t", "9", "12", "é", "!", "?!", "\x1c", "ß", "日本", "́", "😀", "²", "<|endoftext|>"]


def odd_texts(n, longest):
    chance = random.Random(4)
    return ["".join(chance.choice(PIECES) for _ in range(chance.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_joined_halves_equal_the_library(tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    for piece in (1, 7, 40):
        tokenizer = B.ByteTokenizer(ranks, piece_characters=piece)
        for text in [*odd_texts(400, 60), "a" * 300, " " * 300, "1" * 300, "\n" * 99 + "x"]:
            ids = tokenizer.encode(text)
            assert ids.tolist() == tokenizer.library.encode_ordinary(text)
            assert tokenizer.decode(ids) == text.encode()


def test_documents_survive_encoding_and_decoding(spark, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    rows = [*enumerate(odd_texts(50, 40)), (90, None), (90, ""), (None, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = B.decode_documents(B.encode_documents(docs, ranks), ranks).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in got) == sorted((str(i), text or "") for i, text in rows)
    assert B.encode_documents(docs.limit(0), ranks).count() == 0


def test_token_records_round_trip(spark, scratch_dir, tokenizers):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = [*enumerate(odd_texts(60, 80)), (3, "again"), (70, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = f"{scratch_dir}/records"
    files = stored(R.write_token_records(docs, folder, file, end_id=2), "token-files")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    want = sorted((str(i), [*plain.encode(text or "", add_special_tokens=False).ids, 2]) for i, text in rows)
    got = sorted(R.read_token_records(files, folder).collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), np.frombuffer(bytes(r.ids), "<u4").tolist()) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    one = files.orderBy("part").collect()[-1]
    assert R.read_record(folder, one.file, one.records - 1)[0] == ids[-1]
    assert R.write_token_records(docs.limit(0), folder, file, end_id=2).count() == 0


def test_a_damaged_record_is_noticed(spark, scratch_dir, tokenizers):
    folder = f"{scratch_dir}/damaged"
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    files = stored(R.write_token_records(docs, folder, os.path.join(tokenizers, "word_bpe_49k.json"), end_id=2), "token-files")
    name = files.first().file
    with open(f"{folder}/{name}", "r+b") as stream:  # deliberately corrupted for the test
        stream.seek(-6, os.SEEK_END)
        stream.write(b"\xff")
    with pytest.raises(ValueError, match="damaged"):
        R.read_record(folder, name, 0)


@pytest.mark.parametrize("least", [0, 3])
def test_archives_round_trip(spark, scratch_dir, least):
    # Made-up pages: copies, headers inside the payload, empty and missing values, a page recorded twice.
    html = {5: "<p>é</p>", 3: "<p>é</p>", 9: "<p>é</p>", 4: "", 2: None, 8: "ab", 7: "ab", 1: "WARC/1.1\r\n\r\nx: y\r\n\r\n"}
    rows = [(i, f"http://a.example/{i} b\n", text) for i, text in html.items()] + [(3, None, "<p>é</p>"), (None, "", "ab"), (11, "", "z" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = f"{scratch_dir}/archives-{least}"
    files = stored(A.write_archives(pages, folder, min_revisit_bytes=least, archive_bytes=400), "archive-list")
    got = A.read_archives(files, folder).collect()
    first = {}
    for i, _, text in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    want = []
    for i, _, text in rows:
        payload = (text or "").encode()
        revisits = i is not None and len(payload) >= least and i > first[text or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((i, len(payload), digest, "revisit" if revisits else "response", first[text or ""] if revisits else None))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert all((r.payload is None) == (r.record_type == "revisit") for r in got)
    with gzip.open(f"{folder}/{files.first().file}") as archive:
        assert archive.readline() == b"WARC/1.1\r\n"
    assert A.write_archives(pages.limit(0), folder).count() == 0


def test_words_are_encoded_once_in_a_process(tokenizers, monkeypatch):
    """Made-up texts; the words of a task before are known, also after newer ones have filled half of the places."""
    monkeypatch.setattr(R, "CACHED_WORDS", 16)
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    first, new = pa.array(["One two, three", None, " two  \n"]), pa.array(["four five six seven"])
    want = R._encoder(file, 0).encode(first, 2)
    R._encoder(file, 0).encode(new, 2)
    monkeypatch.setattr(R.WordEncoder, "_ids", lambda self, texts: pytest.fail(f"encoded again: {texts}") if texts else [])
    assert R._encoder(file, 0).encode(first, 2) == want
    assert [len(ids) for ids in want] == [10, 2, 4]
