import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm.helpers import ODD_TEXTS, WORDS, prose
from tokenizers import Tokenizer

from starwright.llm import retrieval_packing
from starwright.llm.retrieval_packing import Bm25Index, Statistics, pack, term_counts

SCHEMA = "doc_id long, text string, start int"


def index_of(docs: list[list[int]]) -> Bm25Index:
    bounds = np.append(0, np.cumsum([len(d) for d in docs]))
    tokens = np.concatenate(docs)
    held = np.bincount(term_counts(tokens, bounds)[1]).astype(float)
    return Bm25Index(tokens, bounds, Statistics(held, len(docs), len(tokens) / len(docs)))


def test_neighbours_equal_brute_force():
    rng = np.random.default_rng(5)
    docs = [rng.zipf(1.5, rng.integers(3, 60)).clip(max=90).tolist() for _ in range(70)]
    index, mean = index_of(docs), sum(map(len, docs)) / len(docs)
    held = Counter(t for d in docs for t in set(d))
    for seed in range(0, 70, 7):
        scores = {}
        for k, doc in enumerate(docs):
            for t in set(docs[seed]) & set(doc):
                if held[t] > 1:
                    tf, idf = doc.count(t), math.log(1 + (len(docs) - held[t] + 0.5) / (held[t] + 0.5))
                    scores[k] = scores.get(k, 0) + idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        found = index.neighbours(seed).tolist()
        assert set(found) == set(scores)
        assert [scores[k] for k in found] == pytest.approx(sorted(scores.values(), reverse=True))


def test_words_encoded_together_equal_those_encoded_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    # made up: letters whose lower case or composed form is another sequence
    words = ["river", "\u0130stanbul", "na\u00efve", "e\u0301a", "\u65e5\u672c\u8a9e", "\u01c5", "x" * 400, "it's", "a.b", "12", "\u2160"] + [prose(k, 1)[:-2] for k in range(50)]
    got = retrieval_packing._encoder(definition)[0].encode([w.encode() for w in words])
    assert [np.frombuffer(x, np.uint32).tolist() for x in got] == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def test_every_token_lies_in_one_piece(spark):
    texts = ODD_TEXTS + [prose(k, 30 + 17 * k) for k in range(120)] + ["<|endoftext|> Ünïcode I'M"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(2), window=512).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(pieces[i], key=lambda r: r["start"])
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
        assert np.frombuffer(b"".join(r["ids"] for r in own), np.uint32).tolist() == want, repr(text)
        assert {r["doc_tokens"] for r in own} == {len(want)}
    short = 0
    for rows in sequences.values():
        rows.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rows] == np.cumsum([0] + [r["length"] for r in rows])[:-1].tolist()
        size = sum(r["length"] for r in rows)
        assert size <= 512 and size & (size - 1) == 0
        short += size < 512
    assert short <= 20


def test_the_nearest_neighbour_shares_the_rare_words():
    docs = [[0, 1, 2, 3], [0, 4, 5, 6], [0, 1, 2, 7], [0, 8, 9, 4]]
    index = index_of(docs)
    assert [d for d in index.neighbours(0) if d != 0][0] == 2
    assert [d for d in index.neighbours(1) if d != 1][0] == 3


def test_all_terms_of_a_document_count():
    # 0 shares twenty rare terms with one document each, and forty others with document 1 and its three copies
    docs = [[*range(60)], [*range(20, 60)], *([k, *range(100 + 50 * k, 140 + 50 * k)] for k in range(20)), *([*range(20, 60)] for _ in range(3))]
    index = index_of(docs)
    assert set([d for d in index.neighbours(0) if d != 0][:4]) == {1, 22, 23, 24}


@pytest.mark.parametrize("shard_tokens", [1 << 20, 1000])
def test_related_documents_meet_wherever_they_are_stored(spark, shard_tokens):
    # document k and k + 40 share their words with no other; they lie in different partitions
    texts = [" ".join(f"{w}{k % 40}x" for w in WORDS) for k in range(80)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartitionByRange(2, "doc_id")
    rows = pack(docs, window=128, shard_tokens=shard_tokens).collect()
    assert sum(r["length"] for r in rows) == sum({r["doc_id"]: r["doc_tokens"] for r in rows}.values())
    held = defaultdict(set)
    for r in rows:
        held[r["doc_id"]].add(r["sequence_id"])
    assert sum(bool(held[k] & held[k + 40]) for k in range(40)) >= 30


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0
