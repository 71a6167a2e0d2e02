"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.common import read, without

#: Characters given to the tokenizer at once. Longer texts are cut.
BATCH_CHARS = 1 << 18
#: Characters of different words whose numbers of tokens a task remembers.
KNOWN_CHARS = 1 << 20

_EDGE = re.compile(r"(?<=\S)\s")
#: A word with the white space before it, up to what follows its first letters, such as a comma.
#: Python counts the separators 1C to 1F as white space, tokenizers do not.
_WORD = re.compile(r"[^\S\x1c-\x1f]*(?:[A-Za-z]++(?=[\x00-\x7f]|\Z)|[\S\x1c-\x1f]+)|\s+")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def can_cut(tokenizer: str) -> bool:
    """Whether a text may be cut where white space begins, and after a word's first letters, without changing its tokens.

    That holds for byte-level vocabularies that split texts by the usual pattern, in which no token
    has white space after anything else, and whose special strings hold and swallow no white space
    and do not begin with a letter.
    """
    parts = json.loads(tokenizer)
    split = parts.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not parts.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s|^[A-Za-z]", t["content"])
                        for t in parts.get("added_tokens") or ()))


def cut(text: str, most: int) -> Iterator[str]:
    """Pieces of at least ``most`` characters that end where white space begins, and the rest."""
    start = 0
    while len(text) - start > most and (edge := _EDGE.search(text, start + most)):
        yield text[start:edge.start()]
        start = edge.start()
    yield text[start:]


def batches(texts: Iterable[str | None], most: int, cuts: bool) -> Iterator[tuple[list[int], list[str]]]:
    """The texts' pieces with the number of their text, in lists of about ``most`` characters."""
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        for piece in cut(text, most) if cuts and text else [text or ""]:
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= most:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    if rows:
        yield rows, pieces


def word_counter(count: Callable[[list[str]], list[int]], most: int = KNOWN_CHARS) -> Callable:
    """A function from texts to their numbers of tokens that gives each different word to ``count`` once.

    Most words of a text have come before, and to look one up costs less than to split it into tokens.
    What is remembered is dropped when it exceeds ``most`` characters.
    """
    known: dict[str, int] = {}
    held = 0

    def totals(texts: list[str]) -> list[int]:
        nonlocal held
        if held > most:
            known.clear()
            held = 0
        words = [_WORD.findall(text) for text in texts]
        new = [word for word in dict.fromkeys(chain.from_iterable(words)) if word not in known]
        known.update(zip(new, count(new)))
        held += sum(map(len, new))
        return [sum(map(known.__getitem__, each)) for each in words]
    return totals


def counter(tokenizer: str, most: int = BATCH_CHARS) -> Callable:
    """An Arrow function from texts to their numbers of tokens."""
    cuts = can_cut(tokenizer)

    @F.arrow_udf("bigint")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        encoder = Tokenizer.from_str(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()

        def encoded(pieces: list[str]) -> list[int]:
            return [len(tokens) for tokens in encoder.encode_batch_fast(pieces, add_special_tokens=False)]

        lengths = word_counter(encoded) if cuts else encoded
        for texts in columns:
            totals = [0] * len(texts)
            for rows, pieces in batches((text.as_py() for text in texts), most, cuts):
                for row, length in zip(rows, lengths(pieces)):
                    totals[row] += length
            yield pa.array(totals, pa.int64())
    return count


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file, by default :func:`default_tokenizer`.
    No begin or end tokens are added, and nothing is truncated or padded. Special strings inside a text
    count as the tokenizer counts them by default. Only the counts leave the Python workers.

    A null text counts as empty. Repeated rows stay, each with its counts. Other columns pass through,
    and columns with the names of the results are replaced.
    """
    count = counter(tokenizer or default_tokenizer())
    return without(docs, "n_bytes", "n_tokens", "over_limit").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).withColumn(
        "n_tokens", count("text")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return count_tokens(read(spark, base, "documents").select("doc_id", "text")).drop("text")
