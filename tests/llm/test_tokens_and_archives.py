"""Token ids against the libraries, packing limits, archive round trips and the pipeline."""

import io
import gzip
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from recweave.llm.packing import fill_bins, pack_documents
from recweave.llm.piece_tokens import decode_pieces, encode_pieces
from recweave.llm.web_archives import GZIP, make_seekable, open_store, read_archives, split_records, write_archives
from recweave.llm.word_tokens import WordIds
from tests.llm.rows import documents, prose, sample_texts, tokenizer


def test_piece_ids_and_text(spark):
    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(documents(spark), path)
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()}
    texts = sample_texts()
    for row in encoded.collect():
        ids = [*library.encode(texts[row.doc_id] or ""), library.eos_id()]
        assert row.ids == ids and decoded[row.doc_id] == library.decode(ids)


def test_word_ids_of_every_short_character():
    table, library = WordIds(tokenizer("word_bpe_49k.json")), Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = [f"a{c}b {c}1 {c}{c}! it's{c}'LL" for c in map(chr, range(0x180))]
    for text in [*texts, *(t or "" for t in sample_texts()), "İΣ ΑΣ é 日本語 ² x_y"]:
        assert np.frombuffer(table.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packed_documents(spark):
    path = tokenizer("word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), sample_texts()
    rows = sorted(pack_documents(documents(spark, texts), path, max_tokens=128, max_segments=5).collect(), key=lambda r: (r.doc_id, r.start))
    first = [r for r in rows if r.doc_id == 0]
    assert len(first) == 2 * len({r.start for r in first})
    for i, text in list(enumerate(texts))[1:]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own, at = [r for r in rows if r.doc_id == i], 0
        for r in own:
            piece = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(piece), len(ids))
            at += r.length
        assert at == len(ids)
    for number in {r.sequence_id for r in rows}:
        held = sorted((r.offset, r.length) for r in rows if r.sequence_id == number)
        assert len(held) <= 5 and held[0][0] == 0 and sum(held[-1]) <= 128
        assert all(sum(a) == b[0] for a, b in zip(held, held[1:]))
    assert pack_documents(documents(spark).limit(0), path).count() == 0


def test_bins_respect_every_limit():
    draw = np.random.default_rng(2)
    sizes = np.column_stack([draw.integers(1, 100, 500), np.ones(500, int), draw.integers(0, 40, 500)])
    limits = np.array([100, 8, 60])
    bins, places = fill_bins(sizes, limits)
    total = np.zeros((bins.max() + 1, 3), int)
    np.add.at(total, bins, sizes)
    assert (total <= limits).all()
    assert len(set(zip(bins.tolist(), places.tolist()))) == 500
    assert (total[:-1] / limits).max(axis=1).mean() > 0.9


def test_archive_round_trip(spark, tmp_path):
    # Invented pages: equal payloads, an empty and a null one, and line ends inside.
    html = ["<p>a</p>", "<p>a</p>", "", None, "é\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    streams, records = f"{tmp_path}/streams", f"file:{tmp_path}/records"
    seekable = make_seekable(write_archives(pages.repartition(2), streams), streams, records)
    got = {r.page_id: r for r in read_archives(seekable, records).collect()}
    last = {(h or ""): i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        full = last[h or ""] == i
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if full else ("revisit", last[h or ""]))
        assert got[i].payload_bytes == len((h or "").encode())
        assert got[i].payload == ((h or "").encode() if full else None)
    plain = write_archives(pages, f"{tmp_path}/plain", min_bytes=100)
    assert read_archives(make_seekable(plain, f"{tmp_path}/plain", records), records).where("record_type = 'revisit'").count() == 0
    assert write_archives(pages.limit(0), f"{tmp_path}/none").count() >= 0
    assert open_store(records)[1] == f"{tmp_path}/records"


def test_members_hold_one_record_each():
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
    out = io.BytesIO()
    members = split_records(io.BytesIO(gzip.compress(record * 3)), out)
    assert [zlib.decompress(out.getvalue()[at : at + n], GZIP) for at, n in members] == [record] * 3


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    good = spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1")
    kept = corpus_pipeline.keep_good_quality(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert kept.join(good, "doc_id").count() >= 0.98 * docs.join(good, "doc_id").count()
    out = corpus_pipeline.run(spark, sf0001)
    assert 0 < out.select("doc_id").distinct().count() < docs.count()


def test_pipeline_stages_empty_and_copies(spark):
    one = spark.createDataFrame([(5, prose(90, 1)), (3, prose(90, 1)), (4, prose(90, 2))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, one, "").collect()) == [3, 4]
