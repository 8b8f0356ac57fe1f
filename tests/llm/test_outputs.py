"""Packing, token files, archives and shards: exact round trips."""

import gzip
import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from postpulse.llm import packing, sharding, token_files, warc
from postpulse.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def ids(odd_texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in odd_texts.items()}


def crc(numbers):
    return zlib.crc32(np.array(numbers, "<u4").tobytes())


def test_packing(odd_docs, ids, no_docs, unidentified_docs):
    rows = packing.pack(odd_docs, tokenizer_file(), capacity=512, end_id=1).collect()
    places = defaultdict(list)
    for row in rows:
        whole = [*ids[row.doc_id], 1]
        assert (row.start, row.length) == (row.piece * 512, min(512, len(whole) - row.piece * 512))
        assert row.ids_crc32 == crc(whole[row.start : row.start + row.length])
        places[row.sequence_id].append((row.offset, row.length))
    assert sum(r.length for r in rows) == sum(len(i) + 1 for i in ids.values())
    for parts in places.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(places) <= -(-sum(r.length for r in rows) // 512) + 1
    assert packing.pack(no_docs, tokenizer_file()).count() == 0
    assert packing.pack(unidentified_docs, tokenizer_file()).count() == 5


def test_fillings_use_each_length_as_often_as_it_occurs():
    rng = np.random.default_rng(3)
    for capacity in (10, 64, 200):
        counts = rng.integers(0, 1000, capacity + 1) * (rng.random(capacity + 1) < 0.4)
        counts[0] = 0
        plan = packing.plan_fillings(counts, capacity, rounds=50)
        assert (sum(filling * times for filling, times in plan) == counts).all()
        assert all((filling * np.arange(capacity + 1)).sum() <= capacity for filling, _ in plan)


def test_token_files(spark, tmp_path, odd_docs, ids, no_docs, unidentified_docs):
    files = token_files.write_token_files(odd_docs, f"file://{tmp_path}/all", tokenizer_file())
    rows = {r.doc_id: r for r in token_files.read_token_files(files, f"file://{tmp_path}/all").collect()}
    start = 0
    for i in sorted(ids):
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids[i]) + 1, crc([*ids[i], 2]))
        start += len(ids[i]) + 1
    for name, docs, count in (("none", no_docs, 0), ("odd", unidentified_docs, 5)):
        files = token_files.write_token_files(docs, f"file://{tmp_path}/{name}", tokenizer_file())
        assert token_files.read_token_files(files, f"file://{tmp_path}/{name}").count() == count


def test_numbers_of_all_lengths():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for count in range(len(numbers) + 1):
        assert (token_files.unpack_numbers(*token_files.pack_numbers(numbers[:count]), count) == numbers[:count]).all()


def test_archives(spark, tmp_path):
    long = "<p>é</p>" * 400
    pages = {1: long, 2: long, 3: long + "x", 4: "short", 5: "short", 6: None, 7: "", 8: "\r\n\r\n" * 300, 9: long}
    rows = [(i, f"http://example.org/{i}\n", html) for i, html in pages.items()] + [(None, None, long)]
    folder = f"file://{tmp_path}/pages"
    assert warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), folder) == 10
    records = warc.read_warc(spark, folder)
    found = {r.record_id: r for r in records.collect()}
    for i, html in pages.items():
        payload, row = (html or "").encode(), found[f"urn:page:{i}"]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:9") if i in (1, 2) else ("response", None))
        assert row.payload is None if i in (1, 2) else bytes(row.payload) == payload
    assert {r.record_id for r in records.where("record_type = 'revisit'").collect()} == {"urn:page:1", "urn:page:2"}
    assert records.where("target_uri = 'http://example.org/4'").first().payload == b"short"
    assert warc.read_warc(spark, folder, payload=False).where("payload IS NULL").count() == 10
    archives = [gzip.decompress(p.read_bytes()) for p in (tmp_path / "pages").glob("*.warc.gz")]
    assert sum(a.count(b"WARC/1.1\r\n") for a in archives) == 10
    # The same records without the length field, as other tools write them.
    (tmp_path / "plain").mkdir()
    parts = [b"WARC/1.1\r\n" + part for a in archives for part in a.split(b"WARC/1.1\r\n")[1:]]
    (tmp_path / "plain" / "a.warc.gz").write_bytes(b"".join(gzip.compress(part) for part in parts))
    assert {r.record_id: r for r in warc.read_warc(spark, f"file://{tmp_path}/plain").collect()} == found
    assert warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/none") == 0


def test_shards(odd_docs, odd_texts, no_docs, unidentified_docs):
    rows = sharding.shard_documents(odd_docs, shards=6).collect()
    size = {i: len((t or "").encode()) + 8 for i, t in odd_texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (size[i], zlib.crc32((t or "").encode())) for i, t in odd_texts.items()}
    shards, homes, groups = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in rows:
        shards[r.shard].append(r.slot)
        homes[odd_texts[r.doc_id] or ""].add(r.shard)
        groups[odd_texts[r.doc_id] or ""] += r.size
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values()) and max(shards) <= 5
    assert all(len(home) == 1 for home in homes.values())
    assert sharding.shard_documents(no_docs).count() == 0
    assert sharding.shard_documents(unidentified_docs).count() == 5


def test_capacity_is_the_smallest_that_suffices():
    rng = np.random.default_rng(4)
    for _ in range(50):
        sizes = rng.integers(1, 50, 12).tolist()
        blocks = [sharding.Block(i, 64, s, s, 1) for i, s in enumerate(sizes)]
        least = sharding._least_capacity(blocks, 4, divisible=False)
        best = min(
            max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:c]), sum(sizes[c:]))
            for a in range(13) for b in range(a, 13) for c in range(b, 13)
        )
        assert max(least, max(sizes)) == best
