"""Token counts, token-id files and byte-level BPE against the tokenisers' own results."""

import base64
import os

import numpy as np
import pyarrow as pa
import pytest

from dossier.llm import byte_bpe, prefix_counts, token_files


def test_prefix_counts_equal_the_librarys(docs, texts, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, prefix_counts.TOKENIZER)
    model = SentencePieceProcessor(model_file=path)
    rows = prefix_counts.prefix_token_counts(docs, path, budget=50).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["n_tokens"] == len(model.encode(text))
        assert r["n_bytes"] == len(text.encode())
        if len(text) < 2000:
            counts = prefix_counts.counts(r["changes"]).tolist()
            assert counts == [len(model.encode(text[:n + 1])) for n in range(len(text))]
            assert r["budget_chars"] == max(
                [n + 1 for n, c in enumerate(counts) if c <= 50], default=0)


def test_packed_numbers_come_back():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], range(1001)):
        numbers = np.array(values, "<u4")
        control, data = token_files.pack(numbers)
        assert len(control) == -(-len(numbers) // 4)
        assert token_files.unpack(control, data, len(numbers)).tolist() == numbers.tolist()


def test_token_files_hold_the_librarys_ids_in_order(spark, docs, texts, tokenizers, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch}/files", path)
    rows = token_files.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect()
    start = 0
    for r, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_words_encoded_once_give_the_ids_of_whole_texts(tokenizers, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "REMEMBERED", 5)
    monkeypatch.setattr(token_files, "TOGETHER", 40)
    path = os.path.join(tokenizers, token_files.TOKENIZER)
    texts = [None, "", " ", "a", " a", "a ", "a  b", "x\n", "x\n y", "a \n", "a b\n", "a b ", "it's we'll",
             "<|endoftext|> a", "a <|endoftext|>b", "\u3000 a", "a\x85 b", "a\xa0b c", "a\x1c b", "z \x1c",
             "one two one", "two one " * 20, "caf\xe9 \U0001f600 b", "\t\t a", "a\r\n b"]
    encoder, whole = token_files.Encoder(path), Tokenizer.from_file(path)
    for _ in range(2):
        found = list(encoder.ids(pa.array(texts)))
        assert [f.tolist() for f in found] == [
            whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_files_of_no_documents(spark, no_docs, tokenizers, scratch):
    token_files.write_token_files(no_docs, f"{scratch}/none",
                                  os.path.join(tokenizers, token_files.TOKENIZER))
    assert token_files.read_token_files(spark, f"{scratch}/none").isEmpty()


@pytest.mark.parametrize(("chunk", "overlap"), [(50, 10), (400, 60), (32_768, 1_024)])
def test_byte_bpe_round_trip(docs, texts, tokenizers, chunk, overlap):
    import tiktoken

    path = os.path.join(tokenizers, byte_bpe.RANKS)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    twice = docs.union(docs.where("doc_id < 3"))
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(twice, path, chunk, overlap), path).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(r["text"]) == text.encode()
