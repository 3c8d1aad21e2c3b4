import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auditlake.llm.piece_bpe import PieceEncoder, encode_documents
from auditlake.llm.token_files import TextTokenizer, token_offsets, token_rows, write_token_files


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(2)
    parts = [" ", " ", "\n", "\t", " ", "　", "▁", "a", "the", "ing", "é", "日", "😀", "<s>", "<0x41>", "<|endoftext|>", "'s", "1", ".", "\x00"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(4000)]
    return [None, "", "x" * 3000, " " * 200, "<|endoftext|> a", *texts]


def test_pieces_match_the_library(odd_texts):
    model = read("piece_bpe_32k.model")
    library, encoder = SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    found = encoder.encode(odd_texts)
    want = [library.encode(t or "") for t in odd_texts]
    assert found.to_pylist() == want
    assert encoder.decode(found) == [library.decode(ids) for ids in want]
    some = [t.replace(" ", "▁") for t in odd_texts[5:300] if t]
    assert [list(encoder.merge("▁" + t)) for t in some] == [library.encode(t) for t in some]


def test_documents_are_encoded(frame, odd_texts):
    rows = list(enumerate(odd_texts[:300]))
    library = SentencePieceProcessor(model_proto=read("piece_bpe_32k.model"))
    got = {r.doc_id: r.tokens for r in encode_documents(frame(rows), read("piece_bpe_32k.model")).collect()}
    assert got == {i: library.encode(t or "") for i, t in rows}
    assert encode_documents(frame([]), read("piece_bpe_32k.model")).collect() == []


def test_byte_tokens_match_the_library(odd_texts):
    definition = read("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    want = [library.encode(t or "", add_special_tokens=False).ids + [0] for t in odd_texts]
    assert TextTokenizer(definition, 0).encode(odd_texts).to_pylist() == want


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_all_ids_in_order(spark, frame, odd_texts, encoding):
    definition = read("byte_bpe_50k.json").decode()
    rows = [(3 * k % 401, t) for k, t in enumerate(odd_texts[:401])]
    path = write_token_files(frame(rows), definition, encoding=encoding, page_rows=20)
    library = Tokenizer.from_str(definition)
    at, want = 0, {}
    for i, t in sorted(rows):
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        want[i] = (at, len(ids), ids)
        at += len(ids)
    got = token_offsets(spark, path, token_rows(spark, path, "tokens")).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.tokens) for r in got} == want
    assert {(r.doc_id, r.start) for r in token_offsets(spark, path).collect()} == {(i, w[0]) for i, w in want.items()}


def test_empty_and_repeated_token_rows(spark, frame):
    definition = read("byte_bpe_50k.json").decode()
    assert token_offsets(spark, write_token_files(frame([]), definition)).collect() == []
    path = write_token_files(frame([(1, "a"), (1, "a"), (None, None)]), definition)
    assert [tuple(r) for r in token_offsets(spark, path).orderBy("start").collect()] == [(None, 0, 1), (1, 1, 2), (1, 3, 2)]
