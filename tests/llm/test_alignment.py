"""Token alignment against a brute-force version."""

from __future__ import annotations

import os
from collections import Counter
from itertools import product

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tidewater.llm.token_alignment import align, align_tokens, link_weights

TEXTS = ["one <|endoftext|> two <s> <unk> <0x41>", "  two  spaces\t\n", "naïve café 漢字かな \U0001F600 ok", "x" * 3000 + " " * 500,
         "unbelievable counterrevolutionaries", "unbelievable counterrevolutionaries", "a\0b", None, "", "not ▁ kept", " ", "é"]


def brute_force(texts):
    """Groups, links and their corpus-wide weights, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {
        chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())

    def b_bytes(k):
        piece = b_model.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(k) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a, b = [], []
        if text:
            ids = a_model.encode(" " + text, add_special_tokens=False).ids
            a = [(k, bytes(byte_of[c] for c in a_model.id_to_token(k))) for k in ids]
            b = [(k, b_bytes(k)) for k in b_model.encode(text)]
            if {b"".join(t for _, t in x) for x in (a, b)} != {(" " + text).encode()}:
                a, b = [], []
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([len(t) for _, t in tokens], dtype=int)
            spans.append([(k, e - len(t), e) for (k, t), e in zip(tokens, ends, strict=True)])
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(k) for k, _, e in side if low < e <= high) for side in spans)
                  for low, high in zip([0, *cuts], cuts, strict=False)]
        links = [(x[0], y[0]) for x, y in product(*spans) if x[1] < y[2] and y[1] < x[2]] if len(a) < 2000 else None
        rows.append((len(a), len(b), ";".join(groups), links))
    return rows


def test_alignment_equals_brute_force(spark):
    want = brute_force(TEXTS)
    count = Counter(pair for *_, links in want for pair in set(links))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    for block_pairs in (1_000_000, 20):
        got = {r.doc_id: r for r in link_weights(align_tokens(docs), block_pairs).collect()}
        for k, (n_a, n_b, groups, links) in enumerate(want):
            r = got[k]
            assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), TEXTS[k]
            assert r.n_groups == (groups.count(";") + 1 if groups else 0)
            assert r.n_best == sum(count[p] == best[p[0]] for p in links)
            assert r.count_sum == sum(count[p] for p in links)


def test_long_chains_of_overlaps_form_one_group():
    found = align(np.array([*range(3, 3001, 3), 3001]), np.array([*range(2, 3001, 3), 3001]))
    assert set(found.a_group) == set(found.b_group) == {0}
    assert len(found.a_link) == 2001


def test_odd_tables(spark):
    schema = "doc_id long, text string, pairs int, n_best string"
    assert link_weights(align_tokens(spark.createDataFrame([], schema))).count() == 0
    rows = [(None, "no id", 1, ""), (None, "no id", 1, ""), (1, None, 1, "")]
    got = link_weights(align_tokens(spark.createDataFrame(rows, schema)))
    assert got.count() == 3
    assert got.where("doc_id IS NULL").select(F.sum("count_sum") / F.sum("n_links")).first()[0] == 2.0
