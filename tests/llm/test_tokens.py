"""Tokenizers, token files, packing and archives: equal ids and exact round trips, on texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from xgscope.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, decode_documents, encode_documents
from xgscope.llm.packing import fullest, pack_documents
from xgscope.llm.queries import archived_pages, byte_encoded_documents, packed_documents
from xgscope.llm.token_files import EliasFano, TokenFile, read_token_files, write_token_files
from xgscope.llm.warc import read_warc, warc_record, write_warc

TEXTS = [
    None, "", "  ", "It's 12 o'clock,  isn't it?\n\n  Yes!", "café   naïve x 　", "漢字かな 42", "<|endoftext|> a",
    "word " * 900, "ab" * 400, "é É", "\r\n a\tb",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i % 7 else None, t, "x") for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string").cache()


def file_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(documents) -> list[tuple[int | None, np.ndarray]]:
    tokenizer = Tokenizer.from_file(file_of("word_bpe_49k.json"))
    return [
        (r["doc_id"], np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4"))
        for r in documents.collect()
    ]


def test_byte_bpe_equals_the_reference_library(spark, documents, tmp_path):
    path = file_of("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected, digests = Counter(), Counter()
    for r in documents.collect():
        text = r["text"] or ""
        ids = np.array(known.encode_ordinary(text), "<u4")
        expected[r["doc_id"], tuple(ids.tolist()), text] += 1
        digests[r["doc_id"], len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    decoded = decode_documents(encode_documents(documents, path), path).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in decoded) == expected
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert Counter(map(tuple, byte_encoded_documents(spark, str(tmp_path)).collect())) == digests
    assert ByteBPE(ranks).encode_piece(b"aaab" * 500) == known.encode_ordinary("aaab" * 500)


@pytest.mark.parametrize("values", [[], [5], [0, 0, 0], [-3, 1, 1, 9, 2**62], list(range(0, 5000, 3))])
def test_elias_fano_returns_every_entry(values):
    packed = EliasFano.frombytes(EliasFano.encode(np.array(values, np.int64)).tobytes())
    assert packed.all().tolist() == values
    assert [packed.select(i) for i in range(len(values))] == values


def test_token_files_round_trip(documents):
    files = write_token_files(documents, file_of("word_bpe_49k.json"), file_tokens=1000)
    found = read_token_files(files).orderBy("start").collect()
    assert Counter((r["doc_id"], *r["ids"]) for r in found) == Counter((i, *ids.tolist()) for i, ids in expected_ids(documents))
    assert [r["start"] for r in found] == [sum(len(r["ids"]) for r in found[:i]) for i in range(len(found))]
    # One document from the middle of a file, without reading the others.
    listed = max(files.collect(), key=lambda r: r["documents"])
    with open(listed["path"], "rb") as raw:
        file = TokenFile(raw)
        middle = listed["documents"] // 2
        before = sum(r["tokens"] for r in files.collect() if r["place"] < listed["place"])
        at = next(i for i, r in enumerate(found) if r["start"] == before) + middle
        assert file.document(middle).tolist() == found[at]["ids"]
    assert [r["doc_id"] or 0 for r in found] == sorted(r["doc_id"] or 0 for r in found)


def test_packing_places_every_piece_without_gaps(documents):
    found = pack_documents(documents, file_of("word_bpe_49k.json"), size=300).collect()
    expected = [
        (i, at // 300, at, len(ids[at : at + 300]), tuple(ids[at : at + 300].tolist()))
        for i, ids in expected_ids(documents) for at in range(0, len(ids), 300)
    ]
    assert Counter((*r[:4], tuple(r["ids"])) for r in found) == Counter(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 300
    assert len(sequences) == -(-sum(r["length"] for r in found) // 300)


def test_packed_documents_have_the_checksums_of_their_ids(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = packed_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert Counter((r["doc_id"], r["length"], r["ids_crc32"]) for r in found.collect()) == Counter(
        (i, len(ids), crc32(ids)) for i, ids in expected_ids(documents)
    )


def test_fullest_combination():
    assert fullest([9, 7, 4], [1, 1, 2], 15) == {7: 1, 4: 2}
    assert fullest([9, 7], [1, 1], 5) == {}


def test_archives_round_trip_in_ranges_of_any_size(spark, tmp_path):
    # Made-up pages: equal long ones, equal short ones, null, and one that looks like an archive itself.
    html = [None, "", "short", "short", "y" * 200, "é" * 100, "y" * 200, "é" * 100, "WARC/1.1\r\n\r\n" * 20]
    pages = spark.createDataFrame([(9 - i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id int, url string, html string")
    files = write_warc(pages)
    smallest = {h: 9 - i for i, h in enumerate(html)}
    expected, described = Counter(), Counter()
    for i, h in enumerate(html):
        data, first = (h or "").encode(), smallest[h]
        again = len(data) >= 100 and first < 9 - i
        kind = "revisit" if again else "response"
        expected[str(9 - i), f"http://h/{i}", kind, b"" if again else data, str(first) if again else None] += 1
        described[9 - i, len(data), hashlib.sha256(data).hexdigest(), kind, first if again else None] += 1
    for size in (64 << 20, 300):
        assert Counter(
            (r["headers"]["x-page-id"], r["url"], r["record_type"], bytes(r["content"]), r["headers"].get("x-refers-to-page-id"))
            for r in read_warc(files, size).collect()
        ) == expected
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert Counter(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == described


def test_a_record_cut_off_at_the_end_is_reported(spark, tmp_path):
    long = random.Random(1).randbytes(3_000_000)
    whole = warc_record({"WARC-Type": "response"}, long)
    (tmp_path / "cut.warc.gz").write_bytes(whole + whole[: len(whole) // 2])
    files = spark.createDataFrame([(str(tmp_path), str(tmp_path / "cut.warc.gz"), len(whole) * 3 // 2)], "folder string, path string, size long")
    for split in (700_000, 1 << 30):
        first, cut = sorted(read_warc(files, split).collect(), key=lambda r: len(r["content"]), reverse=True)
        assert bytes(first["content"]) == long and "warc-truncated" not in first["headers"]
        assert cut["record_type"] == "response" and cut["headers"]["warc-truncated"] == "unspecified"
        assert 1_000_000 < len(cut["content"]) < len(long) and long.startswith(bytes(cut["content"]))


def test_archives_of_other_writers_keep_url_headers_and_content(spark, tmp_path):
    # A made-up response, with headers as other tools write them.
    content = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>hello</p>"
    headers = {"warc-type": "response", "WARC-Target-URI": "<http://h/a?b=c:d>", "WARC-Concurrent-To": "<urn:a>", "WARC-Concurrent-to": "<urn:b>"}
    path = tmp_path / "other.warc.gz"
    path.write_bytes(warc_record({"WARC-Type": "warcinfo"}, b"software: x") + warc_record(headers, content))
    files = spark.createDataFrame([(str(tmp_path), str(path), path.stat().st_size)], "folder string, path string, size long")
    info, page = sorted(read_warc(files).collect(), key=lambda r: r["record_type"], reverse=True)
    assert (info["record_type"], info["url"], bytes(info["content"])) == ("warcinfo", None, b"software: x")
    assert (page["url"], bytes(page["content"])) == ("http://h/a?b=c:d", content)
    assert page["headers"]["warc-concurrent-to"] == "<urn:a>, <urn:b>"
