import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablefit.llm import token_cache
from tablefit.llm.token_cache import CachingEncoder
from tablefit.llm.token_shards import compressed, document_tokens, expanded, token_shards, tokenizer_description, tokens_between
from tablefit.llm.work import written

DESCRIPTION = tokenizer_description()
PLAIN = Tokenizer.from_str(DESCRIPTION)
CACHING = CachingEncoder(DESCRIPTION)


def plain_ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("ab é'st1 \n\t\r\x0b\x1c\x1f\x85\xa0   　 𝄞.!<|>")), st.text(), st.just("a  <|endoftext|> b<|endoftext|>")), max_size=6))
def test_pieces_give_the_tokens_of_whole_texts(texts):
    found = [ids[a:b].tolist() for _, ids, offsets in CACHING.encode(pa.array(texts, pa.string())) for a, b in zip(offsets[:-1], offsets[1:])]
    assert found == [plain_ids(text) for text in texts]


def test_control_strings_and_a_full_memory(monkeypatch):
    monkeypatch.setattr(token_cache, "KNOWN_BYTES", 3000)
    encoder, draw = CachingEncoder(DESCRIPTION), random.Random(8)
    for _ in range(40):
        texts = [" ".join(draw.choice(["the", "of", "<|endoftext|>", "a<|endoftext|>b", f"w{draw.randint(0, 999)}"]) for _ in range(60)) for _ in range(3)]
        found = [ids[a:b].tolist() for _, ids, offsets in encoder.encode(pa.array(texts)) for a, b in zip(offsets[:-1], offsets[1:])]
        assert found == [plain_ids(text) for text in texts]
        assert encoder.size < 20_000


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.integers(2, 5))
def test_compression_round_trip(ids, least):
    symbols, rules, sizes = compressed(np.array(ids, np.uint32), least)
    assert expanded(symbols, rules).tolist() == ids
    shard = {"symbols": symbols.astype("<u4").tobytes(), "rules": rules.astype("<u4").tobytes(), "rule_tokens": sizes.astype("<i8").tobytes()}
    for a in range(0, len(ids), 7):
        for b in range(a + 1, min(len(ids), a + 20) + 1, 3):
            assert tokens_between(shard, a, b).tolist() == ids[a:b]


def test_frequent_pairs_shorten_a_shard():
    ids = np.array([5, 6, 7, 8] * 1000, np.uint32)
    assert len(compressed(ids)[0]) < 100


def test_shards_hold_every_document_in_order(spark):
    draw = random.Random(4)
    rows = [(k * 3, " ".join(draw.choice(["the", "then", "été", "x!", "\n"]) for _ in range(draw.randint(0, 50))), 1) for k in range(300)]
    rows += [(7, None, 1), (8, "", 1), (9, "!" * 5 + "a!b" * 900, 1), (9, "again", 1), (10, "!", 1)]
    shards = written(token_shards(spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(7), DESCRIPTION, 500), "test-shards")
    start = 0
    found = document_tokens(shards).orderBy("start").collect()
    for row, (doc, text, _) in zip(found, sorted(rows, key=lambda r: (r[0], r[1] or "")), strict=True):
        ids = plain_ids(text) + [0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    for shard in shards.collect():
        starts = [*shard.symbol_starts, len(shard.symbols) // 4]
        assert len(shard.doc_ids) == len(shard.n_tokens) == len(shard.symbol_starts)
        rules = np.frombuffer(shard.rules, "<u4").reshape(-1, 2)
        assert [len(expanded(np.frombuffer(shard.symbols, "<u4")[a:b], rules)) for a, b in zip(starts[:-1], starts[1:])] == shard.n_tokens


def test_empty_table(spark):
    assert document_tokens(written(token_shards(spark.createDataFrame([], "doc_id long, text string"), DESCRIPTION), "test-none")).count() == 0
