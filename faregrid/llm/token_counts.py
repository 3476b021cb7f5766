"""Exact token counts of whole texts, looked up word by word.

A subword tokenizer that never merges across a word start gives a text as many
tokens as its pre-tokens have together.  So lengths of pre-tokens are looked up
in two tiers where the text is: a compact table of the corpus's frequent
pre-tokens, broadcast to all workers, and a cache in each worker, which encodes
what is missing.  Pre-tokens themselves are never shuffled; tasks only pass on
a bounded summary of their most frequent ones to build the table.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-tokens in the broadcast table.
FREQUENT = 20_000
#: Counts that a task keeps while it looks for frequent pre-tokens.
SUMMARY = 200_000
#: Lengths that a worker's cache holds; it starts anew when full.
CACHE = 500_000
#: Longer pre-tokens are encoded where they occur, not remembered.
MAX_CACHED_CHARS = 64

_SPACES = re.compile("[ ▁]+[^ ▁]*")


class PieceEncoder:
    """Pre-tokens and their lengths for a sentencepiece model with a leading space and no merges across word starts."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        #: Whether texts can be counted by pre-token.
        self.separable = not any("▁" in p.lstrip("▁") for p in pieces)
        #: Tokens of one space at the end of a text, which is the pre-token "".
        self.last_space = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def split(self, text: str) -> list[str]:
        """Words without the one space before them; further spaces stay."""
        if not text or not self.separable:
            return [text] if text else []
        if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
            return [p[1:] for p in _SPACES.findall(" " + text)]
        return text.split(" ")

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        return [len(ids) if w else self.last_space for w, ids in zip(pre_tokens, self.model.encode(pre_tokens, num_threads=1))]


class JsonEncoder:
    """Whole texts for a tokenizers file: its own pre-tokenizer may look beyond words."""

    def __init__(self, path: str):
        import tokenizers

        self.model = tokenizers.Tokenizer.from_file(path)
        self.model.no_padding()
        self.model.no_truncation()

    def split(self, text: str) -> list[str]:
        return [text]

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        return [len(e.ids) for e in self.model.encode_batch(pre_tokens, add_special_tokens=False)]


_encoders: dict[str, PieceEncoder | JsonEncoder] = {}


def encoder(path: str) -> PieceEncoder | JsonEncoder:
    """The encoder for a tokenizer file (``.model`` or ``.json``), loaded once per worker."""
    if path not in _encoders:
        _encoders[path] = JsonEncoder(path) if path.endswith(".json") else PieceEncoder(path)
    return _encoders[path]


def _frequent(documents: DataFrame, path: str) -> dict[str, int]:
    """Lengths of the most frequent pre-tokens of all texts."""

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, counts = encoder(path).split, Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(split(text))
            if len(counts) > SUMMARY:
                counts = Counter(dict(counts.most_common(SUMMARY // 2)))
        top = [(w, n) for w, n in counts.most_common(FREQUENT) if n > 1 and len(w) <= MAX_CACHED_CHARS]
        yield pd.DataFrame(top, columns=["word", "n"])

    texts = documents.select("text").filter("text is not null")
    words = texts.mapInPandas(summary, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = [r.word for r in words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    return dict(zip(top, encoder(path).lengths(top))) if top else {}


def _counter(path: str, frequent: dict[str, int]) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each text, with its own cache over ``frequent``."""
    model, known = encoder(path), dict(frequent)

    def count(texts: list[str]) -> list[int]:
        nonlocal known
        if len(known) > CACHE:
            known = dict(frequent)
        parts = [model.split(t) for t in texts]
        missing = list({w for p in parts for w in p}.difference(known))
        short = [w for w in missing if len(w) <= MAX_CACHED_CHARS]
        long = [w for w in missing if len(w) > MAX_CACHED_CHARS]
        known.update(zip(short, model.lengths(short)))
        once = dict(zip(long, model.lengths(long)))
        if once:
            return [sum(once[w] if w in once else known[w] for w in p) for p in parts]
        return [sum(map(known.__getitem__, p)) for p in parts]

    return count


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for the whole text of each row.

    ``tokenizer`` is the path of a ``.model`` (sentencepiece) or ``.json``
    (tokenizers) file that every worker can read.  No special tokens are
    added, nothing is cut or padded.  A null text counts as an empty one.
    Other columns are ignored.
    """
    path = os.fspath(tokenizer)
    table = documents.sparkSession.sparkContext.broadcast(_frequent(documents, path))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(path, table.value)
        for texts in batches:
            rows = list(texts.fillna(""))
            yield pd.Series([n for at in range(0, len(rows), 256) for n in count(rows[at : at + 256])], dtype="int64")

    counted = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_tokens", tokens("text"))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
