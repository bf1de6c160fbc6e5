import os
import random
import weakref

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from costlake.llm import token_counts, token_shards
from costlake.llm.common import kept_by_worker
from costlake.llm.language import remembered_scores
from costlake.llm.token_counts import Transducer, count_tokens
from costlake.llm.token_shards import Encoder, OpenShard, read_token_shards, write_token_shards
from tests.llm.rows import documents, prose

TEXTS = [None, "", " ", "  two  spaces ", "a\n\n b\r\n\tc", "▁ ▁a", "Ünï çödé 漢字 🙂 <s> </s> <unk>", "don't STOP. it's 12,345.67!", "<|endoftext|> a<|STARTOFTEXT|>b <|startoftext|>x",
         "İstanbul ΟΔΟΣ é.", "x" * 3000, prose(1, 400), prose(1, 400), "  　\x0b\x1c."]


def test_token_counts_equal_the_library(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    counts = {r.row.doc_id: r.n_tokens for r in count_tokens(documents(spark, TEXTS), model_file).collect()}
    assert [counts[n] for n in range(len(TEXTS))] == [len(model.encode(t or "")) for t in TEXTS]
    assert count_tokens(documents(spark, TEXTS).limit(0), model_file).count() == 0


@pytest.mark.parametrize("chunk", [1, 2, 7])
def test_state_maps_of_any_chunks_compose(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    rng, transducer = random.Random(chunk), Transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for _ in range(200):
        text = "".join(rng.choices("ab \n▁the.\r", k=rng.randint(0, 40)))
        assert transducer.tokens(text) == len(transducer.model.encode(text)), repr(text)


def test_shards_give_back_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_BYTES", 2000)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = [None, None, *range(len(TEXTS) - 3), 0]
    write_token_shards(documents(spark, TEXTS, ids), str(tmp_path / "shards"), tokenizer_file, end_id=2)
    read = sorted(read_token_shards(spark, str(tmp_path / "shards")).collect(), key=lambda r: r.start)
    encode = Tokenizer.from_file(tokenizer_file).encode
    wanted = sorted(((-1 if i is None else i), [*encode(t or "", add_special_tokens=False).ids, 2]) for i, t in zip(ids, TEXTS))
    got = [((-1 if r.key is None else r.key), np.frombuffer(r.ids, "<u4").tolist()) for r in read]
    assert sorted(got) == wanted and [k for k, _ in got] == [k for k, _ in wanted]
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1].tolist()]


def test_documents_are_found_by_key_across_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_BYTES", 200)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = [None, *range(0, 600, 3), 30, 30]
    write_token_shards(documents(spark, [f"text {n}" for n in range(len(ids))], ids), str(tmp_path / "shards"), tokenizer_file, end_id=2)
    every = [(r.key, bytes(r.ids)) for r in read_token_shards(spark, str(tmp_path / "shards")).collect()]
    asked = [0, 30, 31, 597, 10**6]
    found = [(r.key, bytes(r.ids)) for r in token_shards.read_documents(spark, str(tmp_path / "shards"), asked).collect()]
    assert sorted(found) == sorted((key, value) for key, value in every if key in asked) and len(found) == 5
    assert token_shards.read_documents(spark, str(tmp_path / "shards"), []).count() == 0


def test_index_is_minimal_and_tells_unknown_keys():
    keys = sorted(random.Random(1).sample(range(10**9), 5000))
    shard = OpenShard(token_shards.shard(0, 0, keys, [np.array([k], "<u4").tobytes() for k in keys]))
    for key in keys[::50]:
        assert [np.frombuffer(x, "<u4").tolist() for x in shard.copies_of(key)] == [[key]]
    assert len(shard.starts) == len(keys)
    assert sum(bool(list(shard.copies_of(k))) for k in range(10**9, 10**9 + 500)) == 0


def test_empty_table_has_no_documents(spark, tmp_path):
    write_token_shards(documents(spark, TEXTS).limit(0), str(tmp_path / "none"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0


def test_the_next_operator_in_a_worker_frees_the_words_of_the_last():
    encoder = weakref.ref(kept_by_worker(Encoder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert encoder() is not None
    kept_by_worker(remembered_scores, "a model")
    assert encoder() is None
