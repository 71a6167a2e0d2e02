import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from siftwork.llm import periods, tokens
from siftwork.llm.words import word_codes


def brute_runs(words, shortest=12):
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def runs_of(texts, shortest=12):
    codes, first, _ = word_codes(pa.array(texts, pa.string()))
    runs = periods.find_runs(codes, first, shortest)
    return [[(s - a, n, q) for s, n, q in runs.tolist() if a <= s < b] for a, b in zip(first, first[1:])]


@pytest.mark.parametrize("letters,shortest", [(1, 12), (2, 12), (2, 4), (3, 12), (3, 3), (50, 12)])
def test_runs_equal_brute_force(letters, shortest):
    draw = random.Random(letters * 100 + shortest)
    texts = [""]
    for _ in range(120):
        words = [draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randint(1, 2) if letters > 26
                 else chr(97 + draw.randrange(letters)) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):  # copy a stretch over what follows it
            if len(words) > 4:
                a = draw.randrange(len(words) - 2)
                p = draw.randint(1, max(1, (len(words) - a) // 2))
                until = draw.randint(a, len(words))
                words[a:until] = [words[a + i % p] for i in range(until - a)]
        texts.append(" ".join(words))
    assert runs_of(texts, shortest) == [brute_runs(t.split(), shortest) for t in texts]


def test_a_very_long_run_is_one_run():
    assert runs_of(["x " * 50_000, None, "a b " * 30_000]) == [[(0, 50_000, 1)], [], [(0, 60_000, 2)]]


def test_collapse_keeps_one_period_and_odd_rows(spark):
    rows = [(1, "go " + "left right " * 9 + "stop", 5), (1, "go " + "left right " * 9 + "stop", 5),
            (2, None, None), (3, "", 1), (None, " \t one two \n three ", 1), (4, "short short short", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in periods.collapse_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, "go left right stop", [(1, 18, 2)]), (1, "go left right stop", [(1, 18, 2)]), (2, None, []),
        (3, "", []), (None, "one two three", []), (4, "short short short", [])], key=str)
    assert periods.collapse_runs(docs.limit(0)).count() == 0
    best = {r.doc_id: r for r in periods.summarize_runs(docs).collect()}
    assert tuple(best[1])[1:6] == (1, 1, 18, 2, 9000)
    assert tuple(best[2])[1:6] == (0, None, None, None, None)


TEXTS = ["", " ", "it's  fine\n\n  now", "a<|endoftext|> b", "你好 　　 x", "tab\t\tend ",
         "x" * 500, "\x1c y \x85 z", "one two   three " * 40]


def test_counts_equal_whole_texts_at_any_cut():
    whole = tokens.default_tokenizer()
    encoder = Tokenizer.from_str(whole)
    draw = random.Random(5)
    texts = TEXTS + ["".join(draw.choice(["a", "Zz", " ", "  ", "\n", "9", "'s", "　", "é", "<|endoftext|>"])
                             for _ in range(draw.randint(1, 80))) for _ in range(200)]
    assert tokens.can_cut(whole)
    for text in texts:
        for most in (1, 7, 30):
            pieces = list(tokens.cut(text, most))
            assert "".join(pieces) == text
            assert sum(len(encoder.encode(p, add_special_tokens=False)) for p in pieces) == len(
                encoder.encode(text, add_special_tokens=False)), text


def test_each_different_word_is_encoded_once():
    encoder = Tokenizer.from_str(tokens.default_tokenizer())
    given = []

    def count(words):
        given.extend(words)
        return [len(x) for x in encoder.encode_batch_fast(words, add_special_tokens=False)]

    draw = random.Random(6)
    texts = TEXTS + ["".join(draw.choice(["a", "Zz", " ", "  ", "\n", "\x1c", "!", "\xa0", "9", "'s", "é", "<|endoftext|>"])
                             for _ in range(draw.randint(1, 80))) for _ in range(200)]
    whole = [len(encoder.encode(text, add_special_tokens=False)) for text in texts]
    totals = tokens.word_counter(count)
    assert totals(texts) == whole and totals(texts[::-1]) == whole[::-1]
    assert len(given) == len(set(given))
    forgetful = tokens.word_counter(count, 50)
    assert [forgetful([text])[0] for text in texts] == whole


def test_a_vocabulary_that_changes_white_space_is_not_cut():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        assert not tokens.can_cut(f.read())
    lettered = tokens.default_tokenizer().replace('"content":"<|endoftext|>"', '"content":"end.of"').replace(
        '"content": "<|endoftext|>"', '"content": "end.of"')
    assert not tokens.can_cut(lettered)


def test_token_counts_of_odd_rows(spark):
    encoder = Tokenizer.from_str(tokens.default_tokenizer())
    rows = [(i, t, "old") for i, t in enumerate(TEXTS * 2 + ["word " * 200_000])] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = tokens.count_tokens(docs, limit=100).collect()
    assert len(found) == len(rows)
    for r in found:
        n = len(encoder.encode(r.text or "", add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 100)
    assert tokens.count_tokens(docs.limit(0)).count() == 0
