import base64
import os
import random

import numpy as np
import tiktoken
from llm.helpers import ODD_TEXTS, prose

from starwright.llm.byte_bpe import decode, encode

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(4)
    pieces = ["'s", "'ll", "'re", "'", " ", "  ", "\n", "\t", " ", " ", "\x85", "\x1c", "word", "é", "日本", "٣", "12", "½", "!?", "…", "🙂", "'d1", "ʼ", "́", "<|endoftext|>"]
    return ODD_TEXTS + [prose(1, 300)] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 30))) for _ in range(1500)]


def test_ids_and_round_trip(spark):
    rows = list(enumerate(texts()))
    encoding = reference()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    out = {r["doc_id"]: r for r in decode(encode(df)).collect()}
    assert len(out) == len(rows)
    for i, text in rows:
        assert np.frombuffer(out[i]["ids"], np.uint32).tolist() == encoding.encode_ordinary(text or ""), repr(text)
        assert bytes(out[i]["decoded"]) == (text or "").encode()


def test_empty_table(spark):
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def crafted_words(n: int = 1024) -> list[str]:
    """Made up: a word of n letters and its mirror, which sums of powers modulo
    a power of two cannot tell apart."""
    bits = [bin(k).count("1") % 2 for k in range(n)]
    return ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]


def test_crafted_words_get_their_own_tokens(spark):
    texts = crafted_words()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"]: r["decoded"].decode() for r in decode(encode(docs)).collect()} == dict(enumerate(texts))
