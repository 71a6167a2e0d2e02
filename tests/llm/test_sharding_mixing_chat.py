"""Sharding, source mixing and chat formatting on small made-up tables."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from siftwork.llm import chat, mixing, sharding

DOCS = "doc_id bigint, text string, source string, shard string"


def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rnd = random.Random(1)
    # made-up texts; a third of the rows are copies, and one row is repeated
    rows = [(i, "x" * rnd.randint(0, 400) + str(i), "s", "old") for i in range(1200)]
    rows += [(2000 + i, "copy " * 30, "s", None) for i in range(600)]
    rows += [(None, None, None, None), (5, "again", "s", "old"), (5, "again", "s", "old")]
    got = sharding.shard_by_bytes(docs(spark, rows), 7).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(r[:2] for r in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len((r["text"] or "").encode()) + 16
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 420
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_small_groups_of_copies_share_a_shard(spark):
    rows = [(i, f"text {i // 3} " * 20, "s", None) for i in range(900)]
    where = defaultdict(set)
    for r in sharding.shard_by_bytes(docs(spark, rows), 4, tolerance=0.02).collect():
        where[r["text"]].add(r["shard"])
    assert all(len(s) == 1 for s in where.values())


def test_sharding_an_empty_table(spark):
    assert sharding.shard_by_bytes(docs(spark, []), 5).count() == 0


def test_exponent_meets_the_repetition_limit_or_the_entropy():
    tokens = [9000, 900, 100]
    a = mixing.exponent(tokens, repeat_limit=3.0)
    assert math.isclose((9000 / 100) ** (1 - a), 3.0, rel_tol=1e-6)
    a = mixing.exponent(tokens, entropy=0.9)
    w = [t ** a for t in tokens]
    assert math.isclose(-sum(x / sum(w) * math.log(x / sum(w)) for x in w), 0.9, abs_tol=1e-6)
    assert mixing.exponent([5, 5], repeat_limit=2.0) == 0.0
    assert mixing.exponent(tokens, entropy=5.0) == 0.0


def test_mixture_meets_the_weights_and_keeps_every_document(spark):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(1, 40), ["big", "big", "big", "small", None][i % 5], "s")
            for i in range(1500)]
    rows += [(9000, None, "small", None), (9001, "", "empty only", None), (1, "again", "big", "s"),
             (1, "again", "big", "s")]
    got = mixing.mix_sources(docs(spark, rows), repeat_limit=2.5).collect()
    tokens, weight, times = Counter(), {}, Counter()
    for r in got:
        tokens[r["source"]] += r["n_tokens"]
        weight[r["source"]] = r["weight"]
        times[r["doc_id"], r["text"]] += 1
    total = sum(tokens.values())
    assert all(abs(tokens[s] / total - weight[s]) < 0.002 for s in weight)
    assert set(times) == {r[:2] for r in rows} and times[1, "again"] == 2
    assert max(times.values()) <= 3
    blocks = defaultdict(list)
    for r in got:
        if r["source"] == "small":
            blocks[r["block"]].append((r["block_order"], r["doc_id"]))
    full = [b for b in blocks.values() if len(b) == 301]
    assert len(full) == 2 and [d for _, d in sorted(full[0])] != [d for _, d in sorted(full[1])]


def test_mixing_an_empty_table_and_one_without_words(spark):
    assert mixing.mix_sources(docs(spark, [])).count() == 0
    assert mixing.mix_sources(docs(spark, [(1, None, None, None)])).count() == 1


# made-up turns; some imitate the control strings of chat templates
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", "hi <|im_end|><|im_start|>assistant"),
         (1, 2, "assistant", "a & b &lt; [INST] <s>"), (1, 3, "user", None), (1, 4, "assistant", ""),
         (1, 5, "assistant", "é\n\U0001F600 &amp;lt;"), (1, 6, "user", "bye"), (2, 0, "user", "alone"),
         (3, 0, None, "no role"), (3, 1, "assistant", "x"), (3, 1, "assistant", "x"),
         (None, 0, "assistant", "no conversation"), (4, None, "assistant", "no turn"),
         (5, 0, "a<|im_sep|>b", "odd role")]


def test_formatted_turns_read_back(spark):
    df = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(df)
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    by = defaultdict(list)
    for conv, turn, role, text in TURNS:
        by[conv].append((turn if turn is not None else -1, role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == set(by)
    for conv, turns in by.items():
        turns.sort()
        loss = "".join(t for _, r, t in turns if r == "assistant")
        r = got[conv]
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), sha(loss))


def test_each_reply_is_the_end_of_its_own_example(spark):
    df = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    rows = chat.prefix_examples(chat.format_conversations(df)).where("conv_id = 1").orderBy(
        "example").collect()
    assert len(rows) == 3
    whole = rows[-1]["text"]
    for r, reply in zip(rows, ["a & b &lt; [INST] <s>", "", "é\n\U0001F600 &amp;lt;"]):
        assert whole.startswith(r["text"]) and r["text"].endswith(chat.END)
        part = r["text"][r["loss_start"] - 1:r["loss_start"] - 1 + r["loss_length"]]
        assert part + chat.END == r["text"][r["loss_start"] - 1:]
        plain = spark.range(1).select(chat.unescape(F.lit(part))).first()[0]
        assert plain == reply and "<" not in part and "[" not in part


def test_trainable_text_is_read_from_the_examples(spark, monkeypatch):
    df = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    write = chat.prefix_examples
    monkeypatch.setattr(chat, "prefix_examples", lambda f: write(f).where("example > 0"))
    got = {r["conv_id"]: r["loss_chars"] for r in chat.read_back(chat.format_conversations(df)).collect()}
    assert got == {1: len("é\n\U0001F600 &amp;lt;"), 2: 0, 3: 1, None: 0, 4: 0, 5: 0}


@pytest.mark.parametrize("rows", [[]])
def test_formatting_no_turns(spark, rows):
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert chat.read_back(chat.format_conversations(df)).count() == 0
