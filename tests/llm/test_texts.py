"""Token codec, packing, chat texts and archives against their libraries and exact round trips."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
import tokenizers

from comptoir.llm import chat, packing, pieces, warc
from comptoir.llm.queries import tokenizer_file

# Made-up texts: scripts, runs of white space, control strings and a long word.
ODD = [None, "", " ", "  a   b\t\n\n c ", "▁x ▁▁", "日本語𝔘 é\x00\x85\xa0", "<|endoftext|> a<|im_end|>", "a" * 3000, "word " * 5000, "it's 1234.\n"]


def texts():
    draw = random.Random(1)
    return ODD + ["".join(draw.choices("aabcdee  \n\tß▁é日thing's.,01", k=draw.randint(0, 60))) for _ in range(300)]


def test_pieces_equal_those_of_the_library(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    df = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").selectExpr("1 as ids", "*", "'x' as decoded")
    for r in pieces.decoded(pieces.encoded(df, model), model).collect():
        assert r.ids == library.encode(r.text or "") and r.decoded == library.decode(r.ids)


def test_every_id_is_packed_once(spark):
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = list(enumerate(texts()))
    ids = {i: np.array(coder.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in rows}
    found, sequences = defaultdict(int), defaultdict(list)
    for r in packing.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), tokenizer_file("byte_bpe_50k.tiktoken"), 256).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        found[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
    assert sorted(sum(n for _, n in p) for p in sequences.values())[1] == 256
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_windows_hold_related_documents_from_all_over_the_table(spark, monkeypatch):
    # Made-up texts of 40 subjects, dealt out so that a subject's documents lie far apart.
    monkeypatch.setattr(packing, "SHARD_DOCS", 40)
    draw = random.Random(6)
    words = [["".join(draw.choices("bcdfghklmnprstvz", k=6)) for _ in range(8)] for _ in range(40)]
    rows = [(i, " ".join(draw.choices(words[i % 40], k=12))) for i in range(1600)]
    sequences = defaultdict(list)
    for r in packing.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("byte_bpe_50k.tiktoken"), 256).collect():
        sequences[r.sequence_id].append(r.doc_id % 40)
    assert sum(len(s) for s in sequences.values()) >= 1600
    assert sum(max(map(s.count, s)) for s in sequences.values()) > 0.6 * sum(map(len, sequences.values()))


def test_neighbours_share_words():
    docs = [np.array(x, np.uint16) for x in ([1, 2, 3, 9], [4, 5, 6, 9], [1, 2, 7, 9], [4, 5, 8, 9])]
    index = packing.Index(docs, np.log1p(4 / np.bincount(np.concatenate(docs), minlength=1 << 16).clip(1)), 4.0)
    index.free[0] = False
    assert next(index.neighbours(0)) == 2


def test_every_term_of_a_long_document_counts(monkeypatch):
    long = np.arange(1, 201, dtype=np.uint16)
    docs = [long, np.array([300, 301], np.uint16), np.array([199, 200], np.uint16)] + [np.array([400 + k, 199, 200], np.uint16) for k in range(40)]
    for common in (0, 1 / 16, 1):
        monkeypatch.setattr(packing, "COMMON", common, raising=False)
        index = packing.Index(docs, np.log1p(50 / np.bincount(np.concatenate(docs), minlength=1 << 16).clip(1)), 5.0)
        index.free[0] = False
        found = list(index.neighbours(0))
        assert found[0] == 2 and found[-1] == 1


def test_conversations_read_back(spark, monkeypatch):
    # Made-up turns, some with the template's control strings inside.
    draw = random.Random(2)
    words = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|", "<\\\\|x", "é\n", "plain ", "<|br|>", None, ""]
    rows = [(c, t, draw.choice(["user", "assistant", "system", "a\nb", None]), draw.choice(words)) for c in range(60) for t in range(draw.choice([1, 2, 90]))]
    rows.append((99, 0, "assistant", "long " * 40_000))
    monkeypatch.setattr(chat, "TURNS", 32)
    expected = {}
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        expected[conv] = (len(own), hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part")
    table = df.selectExpr("conv_id", "turn", "coalesce(role, '') role", "coalesce(text, '') text").sort("conv_id", "turn").select("conv_id", "role", "text").toArrow()
    parts = list(chat._format(table.combine_chunks().to_batches()))
    assert sum(b.num_rows for b in parts) > len(expected)
    got = [r for b in chat._digest(parts) for r in b.to_pylist()]
    assert {r["conv_id"]: tuple(r.values())[1:5] for r in got} == expected
    got = chat.read_back(chat.formatted_conversations(df)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == expected


def test_archives_read_back_in_chunks(spark, monkeypatch):
    rows = [(1, "http://a/é\r\nx", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 3_000_000), (-6, "u", "é")]
    found = warc.read_chunks(*warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    payloads, kinds = defaultdict(bytes), {}
    for r in sorted(found, key=lambda r: (r.page_id, r.chunk)):
        payloads[r.page_id] += r.data
        assert len(r.data) <= warc.CHUNK and r.bytes_so_far == len(payloads[r.page_id])
        kinds[r.page_id] = (r.record_type, r.refers_to, r.payload_bytes)
        assert r.record_type == "revisit" or not r.last or r.digest_so_far == r.payload_digest
    assert kinds == {1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 3_000_000), -6: ("response", None, 2)}
    assert payloads[5] == b"x" * 3_000_000 and payloads[1] == b"" and payloads[-6] == "é".encode()
