"""Token counts, encoding and packing, against the tokenizer libraries."""
import base64
import os
from collections import defaultdict

import numpy as np
import pytest

from enrichflow.llm.byte_bpe import encode_and_decode
from enrichflow.llm.jobs import SPLIT_PATTERN, tokenizer_file
from enrichflow.llm.packing import Limits, pack
from enrichflow.llm.piece_counts import count_tokens


def test_counts_equal_the_library(docs, texts):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert found == {k: (len((x or "").encode()), len(library.encode(x or ""))) for k, x in texts.items()}


def test_encoding_equals_the_library_and_decodes(docs, texts):
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SPLIT_PATTERN).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {k: library.encode_ordinary(x or "") for k, x in texts.items()}
    assert {r.doc_id: r.decoded.decode() for r in rows} == {k: x or "" for k, x in texts.items()}


@pytest.mark.parametrize("limits", [Limits(), Limits(256, segments=3, loss_tokens=200)])
def test_packing_keeps_every_token_and_all_limits(docs, texts, limits):
    from tokenizers import Tokenizer
    library = Tokenizer.from_buffer(tokenizer_file("byte_bpe_50k.json"))
    examples = docs.coalesce(1).withColumn("prompt", docs["text"].substr(1, 9))
    rows = pack(examples, tokenizer_file("byte_bpe_50k.json"), SPLIT_PATTERN, 1, limits, prompt_col="prompt").collect()
    ids, prompts = {}, {}
    for key, text in texts.items():
        prompt = library.encode((text or "")[:9], add_special_tokens=False).ids
        ids[key], prompts[key] = prompt + library.encode(text or "", add_special_tokens=False).ids + [1], len(prompt)
    found, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(found[r.doc_id]) and r.example_tokens == len(ids[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append(r)
    assert found == ids
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= limits.tokens and len(pieces) <= limits.segments
        assert sum(max(0, r.start + r.length - max(r.start, prompts[r.doc_id])) for r in pieces) <= limits.loss_tokens
    if limits == Limits():
        assert len(sequences) <= sum(map(len, ids.values())) // limits.tokens + 2


def test_no_documents_no_tokens(no_docs):
    assert count_tokens(no_docs, tokenizer_file("piece_bpe_32k.model")).collect() == []
    assert encode_and_decode(no_docs, tokenizer_file("byte_bpe_50k.tiktoken"), SPLIT_PATTERN).collect() == []
    assert pack(no_docs, tokenizer_file("byte_bpe_50k.json"), SPLIT_PATTERN, 1).collect() == []
