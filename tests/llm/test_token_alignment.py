"""Alignments against one pass over each text's bytes."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellscope.llm import token_alignment
from cellscope.llm.pieces import default_model
from cellscope.llm.tokens import default_vocabulary

PARTS = ["a", "the", "Wörter", " ", " ", " ", "  ", "\n", "\t", "\0", "<s>", "<|endoftext|>", "<0x0A>", "1234", "中文", "\U0001F9EC", " ", "　", "'s", "...", "\r\n", "\x1c"]


@pytest.fixture(scope="module")
def plain():
    first, second = Tokenizer.from_file(default_vocabulary()), SentencePieceProcessor(model_file=default_model())
    first.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()

    def groups(text):
        if not text:
            return []
        a = [(k, bytes(alphabet[c] for c in first.id_to_token(k))) for k in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode())
             for k in second.encode(text) for p in [second.id_to_piece(k)]]
        if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            return []
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for place, (_, x) in enumerate(side, 1):
                at += len(x)
                found[at] = place
            ends.append(found)
        out, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            p, q = ends[0][end], ends[1][end]
            out.append(([k for k, _ in a[i:p]], [k for k, _ in b[j:q]]))
            i, j = p, q
        return out

    return groups


def expected(texts, groups):
    """Every count, from all links of all texts one by one."""
    aligned = [groups(t) for t in texts]
    links = [[(x, y) for xs, ys in g for x in xs for y in ys] for g in aligned]
    count = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return [(sum(len(xs) for xs, _ in g), sum(len(ys) for _, ys in g), len(g), len(found),
             sum(count[p] == most[p[0]] for p in found), sum(count[p] for p in found),
             hashlib.sha256(";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in g).encode()).hexdigest() if g else "")
            for g, found in zip(aligned, links)]


def test_alignment_equals_the_plain_one(plain):
    r = random.Random(6)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randint(0, 14))) for _ in range(4000)] + ["a▁b", " ", "x" * 3000, "\U0001F9EC" * 99]
    table = token_alignment.UnitTable(default_vocabulary(), default_model())
    found = table.align(texts).to_pylist()
    for text, row in zip(texts, found):
        groups = plain(text)
        assert row["groups"] == ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups), text
        links = Counter(x << token_alignment.ID_BITS | y for xs, ys in groups for x in xs for y in ys)
        assert dict(zip(row["pairs"], row["times"])) == links and row["n_links"] == links.total()


@pytest.mark.parametrize("frequent", [3, 100_000])
def test_counts_over_all_rows(spark, plain, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_LINKS", frequent)
    monkeypatch.setattr(token_alignment, "KEPT_LINKS", 500)
    r = random.Random(2)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randint(0, 30))) for _ in range(300)] + [None, "", "a▁b", "long text " * 120_000]
    docs = spark.createDataFrame([(None if k == 7 else k // 2, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n_a int")
    aligned = token_alignment.align_texts(docs, default_vocabulary(), default_model())
    rows = [(x.n_a, x.n_b, x.n_groups, x.n_links, x.n_best, x.count_sum, hashlib.sha256(x.groups.encode()).hexdigest() if x.groups else "")
            for x in token_alignment.agreement(aligned).collect()]
    assert sorted(rows) == sorted(expected(texts, plain))
    assert token_alignment.agreement(aligned.limit(0)).count() == 0


def test_stored_documents(spark, small_dir, plain):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    found = sorted(map(tuple, token_alignment.document_alignment(spark, small_dir).collect()))
    assert found == sorted((d.doc_id, *e) for d, e in zip(docs, expected([d.text for d in docs], plain)))
