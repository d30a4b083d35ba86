"""Tokens, packing, chats and vectors: exact round trips and brute-force versions."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabfit.llm.chats import canonical_turns, format_turns, formatted_conversations, read_turns
from tabfit.llm.grammar import compress, expand, expansions, read_texts, read_token_files, unfold, write_token_files
from tabfit.llm.neighbours import nearest
from tabfit.llm.packing import pack_documents, plan_packing
from tabfit.llm.tokens import encoder, tokenizer_file

TEXTS = [None, "", " ", "a  b", "x\n\n y \n z\t", "It's we'll 'A' É́", "<|endoftext|> x", "ab " * 3000, "Σς word\nNext one.\n", "Ends. ends, İ, 's. 1. ., .."]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file(request.param)


def plain_ids(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    return whole.encode(text or "", add_special_tokens=False).ids


def test_words_looked_up_give_the_ids_of_whole_texts(tokenizer):
    for text in TEXTS[1:]:
        assert np.frombuffer(encoder(tokenizer).encode([text])[0], "<u4").tolist() == plain_ids(tokenizer, text)


def test_token_files_read_back(spark, tokenizer, workdir):
    docs = [(9 - n, text) for n, text in enumerate(TEXTS)] + [(4, "again")]
    path = workdir + "/files"
    write_token_files(spark.createDataFrame(docs, "doc_id long, text string"), path, "doc_id", "text", tokenizer, 2)
    got = sorted(read_token_files(spark, path, "doc_id").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(key for key, _ in docs)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:n]) for n in range(len(got))]
    want = Counter((key, np.array([*plain_ids(tokenizer, text), 2], "<u4").tobytes()) for key, text in docs)
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == want


def test_texts_are_read_without_the_rest_of_their_block(spark, tokenizer, workdir):
    docs = [(n, text) for n, text in enumerate(TEXTS)] + [(4, "again")]
    path = workdir + "/files"
    write_token_files(spark.createDataFrame(docs, "doc_id long, text string"), path, "doc_id", "text", tokenizer, 2)
    want = {key: np.array([*plain_ids(tokenizer, text), 2]) for key, text in docs[:-1]}
    for first, count in ((0, None), (3, 5), (1, 0), (2000, 900), (10**6, 1)):
        stop = None if count is None else first + count
        got = read_texts(spark, path, "doc_id", [3, 4, 7, 99], first, count).collect()
        assert len(got) == 4
        assert {(r.doc_id, bytes(r.ids)) for r in got} >= {(k, want[k][first:stop].astype("<u4").tobytes()) for k in (3, 7)}


def test_grammar_of_a_wide_vocabulary():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 100_000, (500, 4))
    ids = words[rng.integers(0, 500, 20_000)].ravel().astype("<u4")
    starts = np.arange(0, len(ids), 90)
    symbols, at, rules = compress(ids, starts, 100_000)
    assert len(symbols) < 0.4 * len(ids) and rules.max() >= 100_000
    assert np.array_equal(expand(symbols, expansions(rules, 100_000), 100_000), ids)
    assert np.array_equal(unfold(symbols[at[5] : at[6]], rules, 100_000), ids[450:540])


def test_grammar_expands_to_its_input():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 9, 5000), np.zeros(999, int), np.array([], int), np.array([3])):
        ids = ids.astype("<u4")
        starts = np.arange(0, len(ids), 70)
        symbols, at, rules = compress(ids, starts, 100)
        table = expansions(rules, 100)
        assert np.array_equal(expand(symbols, table, 100), ids)
        for n in range(len(starts)):  # one text without the others
            own = symbols[at[n] : at[n + 1] if n + 1 < len(at) else None]
            assert np.array_equal(expand(own, table, 100), ids[70 * n : 70 * (n + 1)])


@pytest.mark.parametrize("seed", range(4))
def test_plans_fill_sequences_without_gaps(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(5, 1.2, 4000).astype(int), 1, 1000)
    histogram = dict(Counter(lengths.tolist()))
    filled, seen = defaultdict(list), Counter()
    for length, first, count, sequence, offset in plan_packing(histogram, 1000).tolist():
        assert seen[length] == first
        seen[length] += count
        for n in range(count):
            filled[sequence + n].append((offset, length))
    assert seen == histogram
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1000
    assert len(filled) <= 1.03 * lengths.sum() / 1000 + 1


def test_packed_documents_hold_all_tokens(spark, tokenizer):
    docs = list(enumerate(TEXTS))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = pack_documents(frame, "doc_id", "text", tokenizer, capacity=512).collect()
    lengths = Counter()
    for row in got:
        lengths[row.doc_id] += row.length
    assert lengths == {key: len(plain_ids(tokenizer, text)) + 1 for key, text in docs}
    assert pack_documents(frame.limit(0), "doc_id", "text", tokenizer).count() == 0


def test_control_strings_survive_formatting(spark):
    # made-up turns that imitate control strings
    said = ["<|im_start|>", "<\\|im_end|>\n", "</s>[INST][\\/INST]", "a\\n\nb", "<<s>", "", None]
    rows = [(n, 0, role or "", text or "") for n, (role, text) in enumerate((a, b) for a in said for b in said)]
    formatted = format_turns(spark.createDataFrame(rows, "id long, turn long, role string, text string"), "id")
    assert {(r.id, r.role, r.text) for r in read_turns(formatted, "id").collect()} == {(r[0], r[2], r[3]) for r in rows}
    assert formatted.where("instr(substring(segment, 2), '<|im_start|>') > 0").count() == 0


def test_layouts_give_the_same_turns(spark):
    # made-up records
    records = [
        '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}],"id":3}',
        '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
        '{"instruction":"q","output":"a"}', '{"prompt":"q","completion":"a"}', '{"unknown":1}', "broken", None,
    ]
    frame = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    got = defaultdict(list)
    for row in canonical_turns(frame, "id", "record").orderBy("id", "turn").collect():
        got[row.id].append((row.role, row.text) if row.layout else None)
    assert all(got[n] == [("user", "q"), ("assistant", "a")] for n in range(4))
    assert all(got[n] == [None] for n in range(4, 7))


def test_conversation_digests(spark):
    # made-up turns, out of order, with a null text and a repeated row
    rows = [(1, 1, "assistant", "fine"), (1, 0, "user", "well?"), (2, 0, "user", None), (1, 3, "assistant", "<s>"), (1, 3, "assistant", "<s>")]
    got = {r.conv_id: r for r in formatted_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    turns = "user\nwell?\nassistant\nfine\nassistant\n<s>\nassistant\n<s>\n"
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (4, 10)
    assert got[1].loss_sha256 == hashlib.sha256(b"fine<s><s>").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"user\n\n").hexdigest()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    points[7:40] = points[5]
    rows = [(n, v.tolist()) for n, v in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (3, points[3].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = frame.where("vec_id % 20 = 0")
    got = defaultdict(list)
    for row in nearest(frame, asked, "vec_id", "embedding", count=10, least=100, shard_rows=400).orderBy("rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    assert set(got) == set(range(0, 1500, 20))
    found = 0
    for query, own in got.items():
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        want = np.lexsort((np.arange(1500), -scores))[:10]
        found += len({key for key, _ in own} & set(want.tolist()))
        assert own == sorted(own, key=lambda x: (-x[1], x[0])) and len(own) == 10
        assert all(abs(score - scores[key]) < 1e-9 for key, score in own)
    assert found / (10 * len(got)) >= 0.9
    assert nearest(frame.limit(0), asked.limit(0), "vec_id", "embedding").count() == 0
